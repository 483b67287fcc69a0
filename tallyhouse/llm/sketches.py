"""Shingle sets, bottom-k MinHash sketches, and pairwise set comparison within a single task.

A single hash function maps every shingle to 64 bits, and a set's sketch is its k smallest hashes. The k smallest
hashes across two sketches are a uniform sample of the union of their sets, so the fraction present in both
estimates the Jaccard similarity (Broder, 1997).
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    changes,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.texts import Texts


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least `percent` over shingles of `shingle_words` words.

    `miss_chance` bounds the sketches' false negative probability, which is far lower for pairs above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be from 1 to 100 percent"
            )
        if self.least_overlap() < 1:
            raise ValueError(
                "Sketches of this size would miss too many pairs of this similarity"
            )

    def least_overlap(self) -> int:
        """Return the minimum overlap of near duplicates in a full union sketch, with confidence 1 - `miss_chance`."""
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(k, i) * threshold**i * (1 - threshold) ** (k - i)
            for i in range(k + 1)
        )
        return next(
            i for i, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_chance
        )


def build_shingle_sets(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text shorter than a shingle counts as one."""
    words = texts.lower().words()
    word_hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    shingles = word_hashes[starts]
    for step in range(1, shingle_words):
        shingles = mix64(shingles) + word_hashes.take(starts + step, mode="clip") * (
            starts + step < text_ends
        )
    values = mix64(shingles).view(np.int64)
    sorted_hashes = (
        np.sort(values[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist())
    )
    return [hashes[changes(hashes)] for hashes in sorted_hashes]


def union_similar_sets(
    values: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: SimilarityConfig,
    min_overlap: int,
) -> np.ndarray:
    """Merge the `labels` of similar sets, keeping the smallest. Sets that already share a label are not compared.

    Candidate pairs are pruned by set size, then by their union sketch estimate, and are finally verified
    with the exact Jaccard similarity of the full sets.
    """
    labels = labels.copy()
    sizes = np.diff(offsets)
    k = config.sketch_size
    vocabulary, codes = distinct(values)
    max_overlap = segment_sums(np.bincount(codes)[codes] > 1, offsets)
    in_sketch = np.arange(k) < sizes[:, None]
    sketches = np.where(
        in_sketch,
        codes.take(offsets[:-1, None] + np.arange(k), mode="clip"),
        len(vocabulary),
    )
    required_overlap = np.minimum(min_overlap, -(-config.percent * sizes // 100))

    def meets_threshold(
        overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= config.percent * (
            sizes[query] + sizes[candidates] - overlap
        )

    eligible = np.flatnonzero(100 * max_overlap >= config.percent * sizes)
    rank_in_query = np.zeros(len(vocabulary) + 1, np.int32)
    for i, query in enumerate(eligible[:-1]):
        candidates = eligible[i + 1 :]
        candidates = candidates[labels[candidates] != labels[query]]
        candidates = candidates[
            meets_threshold(
                np.minimum(max_overlap[query], max_overlap[candidates]),
                query,
                candidates,
            )
        ]
        if not len(candidates):
            continue
        query_codes = codes[offsets[query] : offsets[query + 1]]
        rank_in_query[query_codes] = np.arange(1, len(query_codes) + 1)
        ranks = rank_in_query[sketches[candidates]]
        rank_in_union = ranks + np.cumsum(ranks == 0, axis=1, dtype=np.int32)
        sketch_overlap = np.count_nonzero((ranks > 0) & (rank_in_union <= k), axis=1)
        candidates = candidates[
            sketch_overlap
            >= np.maximum(required_overlap[query], required_overlap[candidates])
        ]
        overlap = segment_sums(
            rank_in_query[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
            > 0,
            lengths_to_offsets(sizes[candidates]),
        )
        matched_labels = labels[
            np.append(candidates[meets_threshold(overlap, query, candidates)], query)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
        rank_in_query[query_codes] = 0
    return labels
