"""Test suffix sorting and repeated passage removal against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import repeated_passages
from tallyhouse.llm.repeated_passages import find_repeated_passages
from tallyhouse.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm.support import CLASHING_COLUMNS, frame, generate_text
from tests.support.compare import assert_same_rows
from tests.test_recovery import collect_with_shuffle_loss


def brute_force_repeated_spans(rows, min_length=50) -> list[tuple]:
    """Return each row's ID, removed spans and retained bytes, using an index of the lowest doc ID per substring."""
    encoded_rows = [
        (doc_id, (text or "").encode(), text is None) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, text, _ in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    results = []
    for doc_id, text, is_null in encoded_rows:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1) if doc_id is not None else ():
            if first_doc_ids[text[start : start + min_length]] < doc_id:
                removed_mask[start : start + min_length] = True
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                doc_id,
                span_bounds,
                (
                    None
                    if is_null
                    else np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
                ),
            )
        )
    return results


def outcome(result_df):
    return result_df.selectExpr(
        "doc_id",
        "flatten(transform(spans, it -> array(it.start, it.end)))",
        "kept_bytes",
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=80)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=45), st.integers(1, 40)), max_size=4),
    st.integers(1, 3),
)
def test_buckets_form_suffix_array_for_long_repeats(repeats, stride):
    text = "".join(part * count for part, count in repeats).encode()
    starts = np.arange(0, len(text), stride)
    suffix_array = [
        start
        for bucket in SuffixSorter(text).buckets(starts, 128)
        for start in starts[bucket]
    ]
    assert suffix_array == sorted(starts, key=lambda start: text[start:])


def test_bucket_size_is_bounded_and_equal_windows_share_a_bucket():
    text = (generate_text(random.Random(1), 2000) * 2).encode()
    sorter = SuffixSorter(text)
    starts = np.arange(len(text) - 49)
    buckets = list(sorter.buckets(starts, 1024))
    assert max(map(len, buckets)) < 2048
    num_groups = sum(
        np.count_nonzero(~sorter.agrees_with_previous(bucket, 50)) for bucket in buckets
    )
    assert num_groups == len(
        list(groupby(sorted(text[start : start + 50] for start in starts)))
    )


def test_spans_match_hand_computed_example(spark):
    rows = [
        (2, "..abcdefghij--"),
        (1, "abcdefgh+bcdefghi"),
        (3, "ghij--abcdefg"),
        (0, "12345678 12345678"),
    ]
    expected = [
        (0, [], b"12345678 12345678"),
        (1, [], b"abcdefgh+bcdefghi"),
        (2, [2, 11], b"..j--"),
    ]
    assert_same_rows(
        outcome(find_repeated_passages(frame(spark, rows), 8)),
        [*expected, (3, [], b"ghij--abcdefg")],
    )


def test_edge_cases_match_brute_force_and_preserve_columns(odd_docs, odd_rows):
    result_df = find_repeated_passages(odd_docs)
    assert_same_rows(outcome(result_df), brute_force_repeated_spans(odd_rows))
    passthrough_values = (
        result_df.drop("doc_id", "spans", "kept_bytes").first().asDict()
    )
    assert passthrough_values == {
        name: name for name in CLASHING_COLUMNS if name not in ("spans", "kept_bytes")
    }


@pytest.mark.parametrize(
    ("length", "cohort_blocks", "crowd"), [(50, 5, 3), (9, 1000, 5), (120, 8, 10_000)]
)
def test_results_are_unaffected_by_small_limits_and_shuffle_loss(
    large, odd_rows, length, cohort_blocks, crowd
):
    limits = {"block_bytes": 4000, "cohort_blocks": cohort_blocks, "crowd": crowd}
    result_df = find_repeated_passages(frame(large, odd_rows), length, **limits)
    assert_same_rows(
        collect_with_shuffle_loss(outcome(result_df)),
        brute_force_repeated_spans(odd_rows, length),
    )


def test_whole_characters_extends_spans_to_utf8_boundaries(spark):
    shared_passage = "x" * 60
    docs = frame(spark, [(1, f"é{shared_passage}é"), (2, f"a©{shared_passage}èb")])
    result_df = find_repeated_passages(docs, whole_characters=True).filter("doc_id = 2")
    assert_same_rows(outcome(result_df), [(2, [1, 65], b"ab")])


def test_texts_are_not_shuffled(odd_docs):
    plan = (
        find_repeated_passages(odd_docs)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Bucketed: true") == 2


def test_empty_input_returns_no_rows(no_docs):
    assert find_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize(
    ("limits", "crowded"), [({"block_bytes": 10_000}, False), ({"crowd": 5000}, True)]
)
def test_frequent_phrase_triggers_skew_handling_only_if_shard_is_overloaded(
    spark, monkeypatch, limits, crowded
):
    def record_status_codes(replies):
        status_codes.update(b"".join(row.body for row in replies.collect()))
        return replies

    status_codes = set()
    phrase = generate_text(random.Random(2), 100)[:80]
    monkeypatch.setattr(repeated_passages, "materialize", record_status_codes)
    rows = [(doc_id, phrase) for doc_id in range(5000)]
    assert_same_rows(
        outcome(find_repeated_passages(frame(spark, rows), **limits)),
        brute_force_repeated_spans(rows),
    )
    assert (repeated_passages._CROWDED in status_codes) == crowded
