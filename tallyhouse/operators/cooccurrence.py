"""Exact item co-occurrence counts, computed without exploding baskets into one row per pair.

Each pair is assigned to its less frequent item (the owner), and items are partitioned into shards, as in parallel
FP-growth (Li et al., 2008). Each item in a basket is shuffled with its more frequent partners, encoded in one or
two bytes each. A shard counts partners one owner at a time and emits only the pairs that can reach the threshold.

Three techniques bound the work per task without affecting the counts:
- Hot items are salted across several shards, and their partial counts are summed.
- A pair that shares n baskets still shares one after any n - 1 are excluded. The widest baskets can therefore skip
  candidate generation; they are added to the remaining pairs' counts through a per-item bitmask.
- Other wide baskets are split into pieces, and each pair of pieces is processed as a separate tile.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import meets_min_share
from tallyhouse.operators.joins import LookupTable, lookup, join_lookup_tables
from tallyhouse.operators.ordered import number_rows
from tallyhouse.scratch import materialize
from tallyhouse.session import compute_task_count

WIDE_BASKET = 2_000

# Partners processed per shard: enough to justify the task overhead, and few enough to fit in task memory.
MIN_SHARD_WORK = 200_000
MAX_SHARD_WORK = 20_000_000

# Bytes of partner data (encoded or not) that Python processes at once, regardless of batch or shard size.
CHUNK_BYTES = 1 << 18

_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Distinct (`basket`, `item`) postings, with the statistics used to estimate the workload."""

    postings: DataFrame
    count: int
    posting_count: int
    widest: int
    squared_sizes: float

    @classmethod
    def of(cls, rows: DataFrame, basket_col: str, item: str) -> "Baskets":
        """Build baskets from `rows`, ignoring duplicates and rows with a null basket or item."""
        postings = materialize(
            rows.select(basket_col, item).toDF("basket", "item").dropna().distinct()
        )
        stats = (
            _count_basket_sizes(postings)
            .selectExpr("count(*)", "sum(size)", "max(size)", "sum(pow(size, 2))")
            .first()
        )
        return cls(postings, *(stat or 0 for stat in stats))


def _count_basket_sizes(postings: DataFrame) -> DataFrame:
    return postings.groupBy("basket").agg(*alias_columns(size="count(*)"))


def count_pairs(
    baskets: Baskets, min_shared: int, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    """Return item pairs with at least `min_shared` shared baskets and a Jaccard similarity of at least `min_jaccard`.

    Columns: `item_a` (the less frequent), `item_b`, their basket counts `support_a` and `support_b`, and `shared`.
    """
    postings, workload = _mark_wide_baskets(baskets, min(min_shared - 1, _MASK_BITS))
    item_stats = postings.groupBy("item").agg(
        *alias_columns(support="count(*)", mask="bit_or(bit)")
    )
    items = number_rows(
        item_stats.filter(f"support >= {min_shared}"), "id", [F.desc("support"), "item"]
    )

    shards = compute_task_count(
        postings.sparkSession, workload, MIN_SHARD_WORK, MAX_SHARD_WORK
    )
    num_salts = f"ceil(support * {shards} / {max(baskets.posting_count, 1)})"
    # The partner's support is at least the owner's, so the Jaccard threshold implies a minimum shared count.
    min_ratio = 2 * min_jaccard / (1 + min_jaccard)
    min_count = f"greatest({min_shared}, support * {min_ratio.numerator} div {min_ratio.denominator}) - bit_count(mask)"
    shard_cols = alias_columns(
        part=f"pmod(xxhash64(basket), {num_salts})",
        needed=f"if({num_salts} > 1, 1, {min_count})",
    )
    salted = lookup(postings.filter("bit = 0"), items, ["item"], "inner").select(
        "basket", "pieces", "id", *shard_cols
    )
    counts = (
        _count_partners(_build_tiles(salted), shards)
        .groupBy("id_a", "id_b")
        .agg(*alias_columns(shared="sum(shared)"))
    )

    lookups = [
        LookupTable(
            items.toDF(*(f"{name}_{side}" for name in items.columns)), [f"id_{side}"]
        )
        for side in "ab"
    ]
    return (
        join_lookup_tables(materialize(counts), lookups)
        .select(
            "item_a",
            "item_b",
            "support_a",
            "support_b",
            *alias_columns(shared="shared + bit_count(mask_a & mask_b)"),
        )
        .filter(f"shared >= {min_shared}")
        .filter(
            meets_min_share("shared", "support_a + support_b - shared", min_jaccard)
        )
    )


def _mark_wide_baskets(baskets: Baskets, max_masked: int) -> tuple[DataFrame, float]:
    """Return the postings with their basket's mask `bit` (0 if unmasked) and `pieces`, and the remaining workload."""
    if baskets.widest <= WIDE_BASKET:
        return (
            baskets.postings.select("*", *alias_columns(bit="0L", pieces="1L")),
            baskets.squared_sizes,
        )
    wide_baskets = materialize(
        _count_basket_sizes(baskets.postings).filter(f"size > {WIDE_BASKET}")
    )
    masked_baskets = wide_baskets.orderBy(F.desc("size"), "basket").limit(max_masked)
    masked_workload = masked_baskets.selectExpr("sum(pow(size, 2))").first()[0] or 0
    bits = masked_baskets.select(
        "basket",
        *alias_columns(bit="shiftleft(1L, row_number() OVER (ORDER BY basket) - 1)"),
    )
    joined = lookup(
        baskets.postings,
        materialize(wide_baskets.join(bits, "basket", "left")),
        ["basket"],
    )
    basket_cols = alias_columns(
        bit="coalesce(bit, 0L)", pieces=f"coalesce(ceil(size / {WIDE_BASKET}), 1L)"
    )
    return (
        joined.select("basket", "item", *basket_cols),
        baskets.squared_sizes - masked_workload,
    )


def _build_tiles(postings: DataFrame) -> DataFrame:
    """Return one row of `owners` and `partners` per basket, or per ordered pair of pieces of a wide basket."""
    # Replicate each posting across its piece's row and column of the tile grid. A one-piece basket has one tile.
    piece_cols = alias_columns(
        piece="pmod(xxhash64(id), pieces)",
        step="explode(sequence(1 - pieces, pieces - 1))",
    )
    tile_cols = alias_columns(
        owning="pmod(piece + least(step, 0), pieces)",
        partnering="pmod(piece + greatest(step, 0), pieces)",
    )
    aggs = alias_columns(
        owners="collect_list(if(piece = owning, struct(id, needed, part), NULL))",
        partners="collect_list(if(piece = partnering, id, NULL))",
    )
    return (
        postings.select("*", *piece_cols)
        .select("*", *tile_cols)
        .groupBy("basket", "owning", "partnering")
        .agg(*aggs)
    )


def _encode_varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode values as varints (seven data bits and a continuation bit per byte); return the bytes and offsets."""
    sizes = np.searchsorted(1 << np.arange(7, 63, 7), values, "right") + 1
    offsets = np.append(0, np.cumsum(sizes))
    shifted = np.repeat(values, sizes) >> 7 * (
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    )
    return (shifted & 127 | (shifted > 127) << 7).astype(np.uint8).tobytes(), offsets


def _pack_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per owner in a tile, with the ids of its more frequent `partners` as delta-encoded varints."""
    for tiles in _split_batches(batches, _estimate_tile_bytes):
        partners = tiles["partners"].flatten().to_numpy()
        owners = tiles["owners"].flatten()
        partner_tiles, owner_tiles = (
            pc.list_parent_indices(tiles[name]).to_numpy()
            for name in ("partners", "owners")
        )
        owner_ids = owners.field("id").to_numpy()
        deltas = np.where(
            np.diff(partner_tiles, prepend=-1), partners, np.diff(partners, prepend=0)
        )
        packed, offsets = _encode_varints(deltas)
        stride = max(partners.max(initial=0), owner_ids.max(initial=0)) + 1
        sort_keys = partner_tiles * stride + partners
        starts, ends = (
            offsets[np.searchsorted(sort_keys, owner_tiles * stride + bound)]
            for bound in (0, owner_ids)
        )
        non_empty = np.flatnonzero(ends > starts)
        for indices in np.split(
            non_empty, _find_chunk_starts((ends - starts)[non_empty])[1:]
        ):
            lists = [
                packed[start:end]
                for start, end in zip(
                    starts[indices].tolist(), ends[indices].tolist(), strict=True
                )
            ]
            owner_batch = pa.RecordBatch.from_struct_array(owners.take(indices))
            yield owner_batch.append_column("partners", pa.array(lists, pa.binary()))


def _find_chunk_starts(sizes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [*_find_chunk_starts(get_row_sizes(batch)), len(batch)]
        ):
            yield batch[start:end]


def _estimate_tile_bytes(tiles: pa.RecordBatch) -> np.ndarray:
    return 8 * sum(
        pc.list_value_length(tiles[name]).to_numpy() for name in ("owners", "partners")
    )


def _unpack_partners(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists into a flat array of partner ids and the length of each list. No list may be empty."""
    packed = np.frombuffer(b"".join(lists.to_pylist()), np.uint8)
    varint_ends = np.flatnonzero(packed < 128)
    deltas = packed[varint_ends].astype(np.int64)
    pending = np.flatnonzero(packed[varint_ends - 1] > 127)
    offset = 1
    while len(pending):
        positions = varint_ends[pending] - offset
        deltas[pending] = deltas[pending] << 7 | packed[positions] & 127
        pending = pending[packed[positions - 1] > 127]
        offset = offset + 1
    list_ends = np.searchsorted(
        varint_ends, np.cumsum(pc.binary_length(lists).to_numpy())
    )
    prefix_sums = np.cumsum(deltas)
    sizes = np.diff(list_ends, prepend=0)
    return (
        prefix_sums - np.repeat(np.append(0, prefix_sums[list_ends[:-1] - 1]), sizes),
        sizes,
    )


def _count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count partners in input sorted by owner, keeping only one chunk and the last owner's counts in memory."""

    def filter_by_min_count(pair_counts: np.ndarray) -> pa.RecordBatch:
        meets_min_count = pair_counts[2] >= pair_counts[3]
        return pa.record_batch(
            [column[meets_min_count] for column in pair_counts[:3]],
            names=["id_a", "id_b", "shared"],
        )

    # The four rows hold owner ids, partner ids, shared basket counts and minimum counts.
    pending = np.empty((4, 0), np.int64)
    for chunk in _split_batches(
        batches, lambda batch: pc.binary_length(batch["partners"]).to_numpy()
    ):
        partners, sizes = _unpack_partners(chunk["partners"])
        owners, first_idx, owner_idx = np.unique(
            chunk["id"].to_numpy(), return_index=True, return_inverse=True
        )
        min_counts = chunk["needed"].to_numpy()[first_idx]
        id_bits = int(owners[-1]).bit_length()
        pair_keys, counts = np.unique(
            np.repeat(owner_idx << id_bits, sizes) | partners, return_counts=True
        )
        if pending.size and pending[0, 0] == owners[0]:
            # The chunk's first owner has index 0, so its pair keys equal its partner ids.
            _, prev_partners, prev_counts, _ = pending
            positions = np.searchsorted(pair_keys, prev_partners)
            matched = pair_keys.take(positions, mode="clip") == prev_partners
            counts[positions[matched]] += prev_counts[matched]
            pair_keys = np.insert(
                pair_keys, positions[~matched], prev_partners[~matched]
            )
            counts = np.insert(counts, positions[~matched], prev_counts[~matched])
        else:
            yield filter_by_min_count(pending)
        keep_idx = np.flatnonzero(
            counts >= np.append(min_counts[:-1], 0)[pair_keys >> id_bits]
        )
        owner_idx = pair_keys[keep_idx] >> id_bits
        pair_counts = np.stack(
            [
                owners[owner_idx],
                pair_keys[keep_idx] & (1 << id_bits) - 1,
                counts[keep_idx],
                min_counts[owner_idx],
            ]
        )
        completed, pending = np.hsplit(
            pair_counts, [np.searchsorted(owner_idx, len(owners) - 1)]
        )
        yield filter_by_min_count(completed)
    yield filter_by_min_count(pending)


def _count_partners(tiles: DataFrame, shards: int) -> DataFrame:
    return (
        tiles.select("owners", *alias_columns(partners="sort_array(partners)"))
        .mapInArrow(
            _pack_partners, "id bigint, needed bigint, part bigint, partners binary"
        )
        .repartition(shards, "id", "part")
        .sortWithinPartitions("id")
        .mapInArrow(_count_shard, "id_a bigint, id_b bigint, shared bigint")
    )
