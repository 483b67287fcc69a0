"""Test quality counts against a pure Python reference, and quality rules at their thresholds."""

import random
from collections import Counter
from itertools import batched

import pytest

from tallyhouse.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm.support import frame, generate_text, split
from tests.support.compare import assert_same_rows


def reference_quality_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_cases_match_reference_counts(odd_docs, odd_rows):
    result_df = apply_quality_rules(odd_docs)
    counts = result_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "judged",
    )
    assert_same_rows(
        counts,
        [
            (doc_id, *reference_quality_counts(text), "judged")
            for doc_id, text in odd_rows
        ],
    )


def test_reports_failed_rule_for_each_quality_issue(spark):
    clean_text = generate_text(random.Random(5), 120)
    words = split(clean_text)
    cases = {
        clean_text: [],
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["n_words"],
        None: ["n_words"],
        f"{' '.join(words)} {' '.join(words)}": ["repeat_word_share"],
        clean_text.replace(" the ", " ### the "): ["symbols_per_word"],
        clean_text.upper(): ["capital_share"],
        " ".join(f"item{i}" for i in range(60)): ["stop_word_share"],
        "\n".join(f"- {first} {second}" for first, second in batched(words, 2)): [
            "bullet_line_share"
        ],
    }
    result_df = apply_quality_rules(frame(spark, enumerate(cases))).select(
        "doc_id", "failed_rules", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, failures, not failures)
            for doc_id, failures in enumerate(cases.values())
        ],
    )


def test_threshold_is_inclusive(spark):
    docs = frame(spark, [(1, "a b c d e f g h i #"), (2, "a b c d e f g h #")])
    result_df = apply_quality_rules(docs, [QualityRule("symbols_per_word", most=0.1)])
    assert_same_rows(result_df.select("doc_id", "kept"), [(1, True), (2, False)])


def test_plan_has_no_shuffle_or_python_udf(odd_docs):
    plan = apply_quality_rules(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
    assert plan.count("regexp_extract_all") == 1


def test_rejects_unknown_metrics(no_docs):
    with pytest.raises(ValueError, match="n_wrods"):
        apply_quality_rules(no_docs, [QualityRule("n_wrods", least=1)])


def test_empty_input_returns_no_rows(no_docs):
    assert apply_quality_rules(no_docs).collect() == []
