"""Test that packings are valid, lower bounds hold, and exchanges between partitions reduce the bin count."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bin_packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_items,
)
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import checksum
from tests.support.compare import assert_same_rows


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of bins by trying every bin for every item."""
    if not lengths:
        return len(loads)
    length, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def count_valid_bins(placements, capacity: int) -> int:
    """Count the bins in (bin, offset, length) placements, asserting that each is contiguous and within capacity."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id]) and offset + length <= capacity
        bins[bin_id].append(length)
    return len(bins)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 24), max_size=8))
def test_optimum_is_between_lower_bound_and_best_fit(lengths):
    sizes = np.array(lengths, np.int64)
    num_bins = count_valid_bins(
        zip(*best_fit_decreasing(sizes, 24), lengths, strict=True), 24
    )
    assert (
        -(-sum(lengths) // 24)
        <= bin_count_lower_bound(sizes, 24)
        <= brute_force_min_bins(lengths, 24)
        <= num_bins
    )


def test_dual_feasible_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.array([34] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [31] * 9), 100) >= 13


def test_best_fit_places_item_in_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([12, 10, 9, 1]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 10, 19])


def test_exchanges_between_uncertified_partitions_reduce_bin_count(spark):
    items = spark.range(1500).selectExpr(
        "id AS item", "20 + pmod(xxhash64(id), 45) AS length"
    )
    bin_counts = []
    for exchanges in (0, 3):
        packing = pack_items(items, 100, partition_items=60, exchanges=exchanges)
        placements = (
            items.join(packing.placements, "item")
            .select("bin", "offset", "length")
            .collect()
        )
        assert len(placements) == 1500
        bin_counts.append(count_valid_bins(placements, 100))
    certificates = packing.certificates.collect()
    assert (
        bin_counts[1]
        < bin_counts[0]
        == sum(row.bins for row in certificates if row.exchange == 0)
    )
    assert (
        min(row.gap for row in certificates) == 0 < max(row.gap for row in certificates)
    )


def test_splits_only_long_documents_and_preserves_all_tokens(
    odd_docs, odd_rows, tokenizer, library_ids
):
    placements = pack_documents(
        odd_docs, tokenizer, capacity=512, end_id=1, partition_items=100
    ).placements
    expected = []
    for doc_id, text in odd_rows:
        token_ids = [*library_ids(text), 1]
        for start in range(0, len(token_ids), 512):
            chunk = token_ids[start : start + 512]
            expected.append(
                (doc_id, start // 512, start, len(chunk), checksum(chunk), chunk)
            )
    assert_same_rows(placements.drop("sequence_id", "offset"), expected)
    num_bins = count_valid_bins(
        placements.select("sequence_id", "offset", "length").collect(), 512
    )
    assert num_bins <= 1.03 * sum(row[3] for row in expected) / 512

    chunks_by_sequence = defaultdict(list)
    for row in placements.orderBy("offset").collect():
        chunks_by_sequence[row.sequence_id].append(row.ids)
    for row in assemble_sequences(placements).collect():
        chunks = chunks_by_sequence.pop(row.sequence_id)
        assert row.ids == sum(chunks, []) and row.offsets == list(
            accumulate(map(len, chunks[:-1]), initial=0)
        )
    assert not chunks_by_sequence


def test_document_at_exact_capacity_is_not_split(spark, tokenizer):
    docs = spark.createDataFrame(
        [(1, "cat " * 7), (2, "cat " * 8)], "doc_id int, text string"
    )
    placements = pack_documents(docs, tokenizer, capacity=8, end_id=1).placements
    assert_same_rows(
        placements.select("doc_id", "piece", "length"),
        [(1, 0, 8), (2, 0, 8), (2, 1, 1)],
    )


def test_empty_input_returns_no_rows(no_docs, tokenizer):
    assert (
        pack_documents(no_docs, tokenizer, capacity=8, end_id=1).placements.count() == 0
    )
