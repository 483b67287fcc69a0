"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of a single task.

A sample of suffixes, those starting at certain residues modulo a period, is ranked first. The residues form a
difference cover: for any two positions, some shift smaller than the period moves both onto sampled suffixes.
Comparisons therefore never read more than one period, however long the common prefix is. The remaining suffixes
are sorted one bucket at a time, so only the text, the sample ranks and the current bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import changes, sliding_window_integers

# A minimum difference cover modulo 32: every residue is the difference of two of these values.
COVER_PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

SUFFIXES_PER_BUCKET = 1 << 17

# For each pair of residues, the smallest shift that moves both into the cover.
_COVER_SHIFTS = np.array(
    [
        [
            next(
                shift
                for shift in range(COVER_PERIOD)
                if {(i + shift) % COVER_PERIOD, (j + shift) % COVER_PERIOD}
                <= set(DIFFERENCE_COVER)
            )
            for j in range(COVER_PERIOD)
        ]
        for i in range(COVER_PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))


class _PartialOrder:
    """Partially sorted suffixes, grouped by ties. `order` holds their indices and `heads` flags each group's start."""

    def __init__(self, leading_bytes: np.ndarray, starts: np.ndarray):
        """Sort the suffixes at `starts` by their first `COVER_PERIOD` bytes."""
        keys = leading_bytes[starts].astype(np.uint64)
        self.order = np.argsort(keys)
        self.heads = changes(keys[self.order])
        self.tied = np.arange(len(starts))
        self._forget_sorted()
        for depth in range(8, COVER_PERIOD, 4):
            self.split(leading_bytes[starts[self.order[self.tied]] + depth] >> 32)

    def split(self, keys: np.ndarray) -> None:
        """Refine each group by sorting on `keys`, which holds one 32-bit key per suffix that is still tied."""
        composite_keys = np.cumsum(
            self.heads[self.tied], dtype=np.uint64
        ) << 32 | keys.astype(np.uint64)
        permutation = np.argsort(composite_keys)
        self.order[self.tied] = self.order[self.tied][permutation]
        self.heads[self.tied] = changes(composite_keys[permutation])
        self._forget_sorted()

    def group_starts(self, positions: np.ndarray) -> np.ndarray:
        """Return the start of the group containing each position. `positions` must cover complete groups."""
        return np.maximum.accumulate(np.where(self.heads[positions], positions, 0))

    def _forget_sorted(self) -> None:
        is_head = self.heads[self.tied]
        self.tied = self.tied[~(is_head & np.roll(is_head, -1))]


class SuffixSorter:
    """Sorts any subset of a text's suffixes in lexicographic byte order, with a prefix before its extensions."""

    def __init__(self, text: bytes):
        self._leading_bytes = sliding_window_integers(text, ">u8", beyond=COVER_PERIOD)
        sample = (
            np.arange(0, len(text) + COVER_PERIOD, COVER_PERIOD)[:, None]
            + DIFFERENCE_COVER
        ).ravel()
        n_in_bounds = np.searchsorted(sample, len(text))
        # Positions past the end of the text rank below all suffixes, with the furthest ranked lowest.
        self._ranks = np.arange(len(sample), dtype=np.uint32)[::-1].copy()
        partial_order = _PartialOrder(self._leading_bytes, sample[:n_in_bounds])
        pending = np.arange(n_in_bounds)
        lookahead = len(DIFFERENCE_COVER)
        while len(pending):
            self._ranks[partial_order.order[pending]] = (
                len(sample) - n_in_bounds + partial_order.group_starts(pending)
            )
            pending = partial_order.tied
            partial_order.split(self._ranks[partial_order.order[pending] + lookahead])
            lookahead *= 2

    def buckets(
        self, starts: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the distinct positions `starts`, as indices into it, about `bucket_size` at a time.

        Suffixes with the same first eight bytes are always in the same bucket.
        """
        keys = self._leading_bytes[starts].astype(np.uint64)
        stride = max(1, bucket_size // 64)
        splitters = np.unique(
            np.sort(keys[::stride])[bucket_size // stride :: bucket_size // stride]
        )
        bucket_ids = np.searchsorted(splitters, keys).astype(
            np.min_scalar_type(len(splitters))
        )
        del keys
        for bucket_id in range(len(splitters) + 1):
            if len(members := np.flatnonzero(bucket_ids == bucket_id)):
                yield members[self._sort(starts[members])]

    def agrees_with_previous(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first `length` bytes (at least eight) with the previous one."""
        match_idx = np.arange(1, len(starts))
        for depth in (*range(0, length - 8, 8), length - 8):
            current, previous = (
                self._leading_bytes[starts[idx] + depth]
                for idx in (match_idx, match_idx - 1)
            )
            match_idx = match_idx[current == previous]
        return np.bincount(match_idx, minlength=len(starts)).astype(bool)

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first `COVER_PERIOD` bytes, then quicksort all tied groups at once using the sample ranks."""
        partial_order = _PartialOrder(self._leading_bytes, starts)
        rng = np.random.default_rng(0)
        while len(partial_order.tied):
            positions = starts[partial_order.order[partial_order.tied]]
            group_starts = np.flatnonzero(partial_order.heads[partial_order.tied])
            group_sizes = np.diff(group_starts, append=len(positions))
            pivots = np.repeat(
                positions[group_starts + rng.integers(group_sizes)], group_sizes
            )
            shifts = _COVER_SHIFTS[positions % COVER_PERIOD, pivots % COVER_PERIOD]
            partial_order.split(
                np.sign(self._rank(positions + shifts) - self._rank(pivots + shifts))
                + 1
            )
        return partial_order.order

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % COVER_PERIOD]
        ].astype(np.int64)
