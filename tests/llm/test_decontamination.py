"""Test automaton-based contamination detection against a brute-force n-gram search."""

import re
from collections import defaultdict

import pytest

from tallyhouse.llm.decontamination import find_contamination
from tests.llm.support import frame, lower
from tests.support.compare import assert_same_rows


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_contamination(rows, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


@pytest.mark.parametrize("automaton_bytes", [500_000, 1500])
def test_edge_cases_match_brute_force(spark, odd_docs, odd_rows, automaton_bytes):
    long_texts = [text for _, text in odd_rows if len(text or "") > 600][:12]
    items = [
        (i * 7, text[100 : 120 + 25 * i].replace(" ", " - "))
        for i, text in enumerate(long_texts)
    ]
    items += [
        (100, long_texts[11][200:500]),
        (7, "ha " * 20),
        (None, "one two"),
        (8, None),
        (9, "?!"),
        (10, "THE"),
    ]
    benchmark = spark.createDataFrame([*items, items[3]], "item_id bigint, text string")
    result_df = find_contamination(odd_docs, benchmark, automaton_bytes=automaton_bytes)
    actual = result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_same_rows(actual, brute_force_contamination(odd_rows, items))


def test_passage_offsets_refer_to_original_text(spark):
    benchmark = spark.createDataFrame(
        [("q1", "What is 2+2?", "It is four.")], ["item_id", "question", "answer"]
    )
    text = "Café quiz:  WHAT is\n2 + 2 ... naïvely, it is FOUR! But it is fourteen."
    row = find_contamination(
        frame(spark, [(1, text)]), benchmark, ["question", "answer"]
    ).first()
    assert [text.encode()[span.start : span.end] for span in row.passages] == [
        b"WHAT is\n2 + 2",
        b"it is FOUR",
    ]
    assert (row.text, row.n_hit, row.item_ids) == (text, 7, ["q1"])


def test_five_percent_threshold_is_inclusive_and_matches_do_not_cross_documents(spark):
    benchmark = spark.createDataFrame([(1, "red fox")], "item_id int, text string")
    docs = frame(
        spark,
        [
            (1, "red fox" + " x" * 38),
            (2, "red fox" + " x" * 39),
            (3, "a red"),
            (4, "fox den"),
        ],
    )
    result_df = find_contamination(docs.coalesce(1), benchmark).select(
        "doc_id", "n_hit", "contaminated"
    )
    assert_same_rows(
        result_df, [(1, 2, True), (2, 2, False), (3, 0, False), (4, 0, False)]
    )


def test_handles_empty_inputs(spark, no_docs, odd_docs):
    benchmark = spark.createDataFrame([(1, "red fox")], "item_id int, text string")
    assert find_contamination(no_docs, benchmark).collect() == []
    assert (
        find_contamination(odd_docs, benchmark.limit(0)).filter("n_hit > 0").count()
        == 0
    )
