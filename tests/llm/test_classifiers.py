"""Test the quality and toxicity classifiers on held-out documents, and their components against known results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
)
from tallyhouse.llm.label_model import fit_label_model
from tallyhouse.llm.lexicons import (
    count_lexicon_hits,
    build_phrase_lexicon,
    split_words,
)
from tallyhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.llm.training import get_consistent_labels, sample_labelled_documents
from tests.llm.support import frame, generate_text, split
from tests.support.compare import assert_same_rows

# Synthetic test terms: English insults, an invented family of slurs, and a phrase whose words are benign on their own.
ABUSIVE_TERMS = (
    ["idiot", "stupid", "scum", "moron"],
    ["grorxa", "grorxen", "grorxish", "grorxo"],
    ["kamo nepa rave"],
)


def make_texts(*texts: str | bytes) -> Texts:
    return Texts.from_arrow(pa.array(texts, pa.binary()))


def generate_abusive_text(rng: random.Random, terms: list[str]) -> str:
    words = split(generate_text(rng, rng.randint(60, 200)))
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(terms))
    return " ".join(words)


def make_labelled_data(spark, examples: list[tuple[str, int]], label_column: str):
    docs = frame(spark, enumerate(text for text, _ in examples))
    return docs, spark.createDataFrame(
        list(enumerate(label for _, label in examples)),
        f"doc_id int, {label_column} int",
    )


def accuracy(scored_df, examples: list[tuple[str, int]]) -> float:
    return np.mean(
        [
            row.predicted == examples[row.doc_id][1]
            for row in scored_df.select("doc_id", "predicted").collect()
        ]
    )


def assert_scores_depend_only_on_text(scored_df, input_rows):
    rows = scored_df.select(
        "doc_id", "text", "score", "predicted", "measured"
    ).collect()
    assert_same_rows([row[:2] for row in rows], input_rows)
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.measured == "measured"
        for row in rows
    )
    assert len({(row.text or "", round(row.score, 12)) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.fixture
def network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    weights = ByteNetwork.untrained(rng).weights
    return ByteNetwork(
        *(weight + rng.normal(0, 0.1, weight.shape) for weight in weights)
    )


def test_ignores_invalid_labels_and_caps_sample_size(spark):
    docs = frame(spark, [*((doc_id, "text") for doc_id in range(300)), (1, "other")])
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 1),
        (1, 1),
        (1, None),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(
        [*label_rows, *((doc_id, 0) for doc_id in range(10, 300))],
        "doc_id int, good int",
    )
    valid_labels = get_consistent_labels(docs, labels, "good")
    sample = sample_labelled_documents(docs, valid_labels, (25, 25))
    assert_same_rows(sample.filter("label = 1"), [(1, 1, "other")])
    assert sample.count() == 26
    assert_same_rows(
        sample_labelled_documents(
            docs.repartition(5), valid_labels.repartition(2), (25, 25)
        ),
        sample,
    )


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000]
)
def test_chunks_cover_all_byte_windows_without_crossing_texts(length):
    text = bytes(np.random.default_rng(length).integers(1, 250, length, np.uint8))
    chunks, offsets = chunk_texts(make_texts(bytes(200), text, bytes(200)))
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff") for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences(network):
    texts = make_texts(
        *(
            bytes(np.random.default_rng(seed).integers(97, 123, 200, np.uint8))
            for seed in range(4)
        )
    )
    labels = np.array([0.0, 1.0, 1.0, 0.0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    gradients = network.gradients(
        chunk_texts(texts)[0].reshape(4, 2, CHUNK_BYTES), labels
    )
    for weights, gradient in zip(network.weights, gradients, strict=True):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        assert (loss_plus - compute_loss()) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.03
        )
        weights += step


def test_end_of_long_text_affects_score(network):
    base_score, modified_score = network.probabilities(
        make_texts("a" * 200_000 + "aaaa", "a" * 200_000 + "#$%&")
    )
    assert base_score != modified_score


def test_quality_classifier_is_accurate_on_held_out_documents(
    spark, odd_docs, odd_rows
):
    rng = random.Random(8)
    corruptions = [
        lambda words: "!! ".join(words).upper(),
        lambda words: " | ".join(words),
        lambda words: " ".join(word for word in words[:6] for _ in range(25)),
    ]
    examples = [
        (generate_text(rng, rng.randint(30, 150)), int(rng.random() < 0.7))
        for _ in range(900)
    ]
    examples = [
        (text if is_clean else rng.choice(corruptions)(split(text)), is_clean)
        for text, is_clean in examples
    ]
    docs, labels = make_labelled_data(spark, examples, "quality")
    model = fit_quality_classifier(docs.filter("doc_id < 600"), labels)
    assert accuracy(score_quality(docs.filter("doc_id >= 600"), model), examples) > 0.97
    assert_scores_depend_only_on_text(score_quality(odd_docs, model), odd_rows)


def test_lexicon_matches_whole_words_without_crossing_texts():
    lexicons = {
        "one": build_phrase_lexicon(["cat", "Big dog"]),
        "other": build_phrase_lexicon(["cat", "a big dog"]),
    }
    words = split_words(
        make_texts("A BIG, dog; cat cats bobcat CAT", "", "a big", "dog")
    )
    assert count_lexicon_hits(words, lexicons).tolist() == [
        [3, 3],
        [0, 0],
        [0, 0],
        [0, 0],
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(2)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.6, 0.5],
        [0.01, 0.02, 0.05, 0.02, 0.03, 0.25],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.05
    )
    assert model.correlations[5, 6] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    correlated_prob, independent_prob = model.posterior(
        np.array([[0] * 5 + [1] * 3, [1] * 2 + [0] * 6], bool)
    )
    assert correlated_prob < 0.1 and independent_prob > 0.8


def test_mined_labelling_functions_detect_unlisted_abuse_in_held_out_documents(
    spark, odd_docs, odd_rows
):
    rng = random.Random(9)
    benign_terms = ABUSIVE_TERMS[2][0].split()
    examples = [
        (
            generate_abusive_text(rng, benign_terms if i % 4 else ABUSIVE_TERMS[i % 3]),
            int(i % 4 == 0),
        )
        for i in range(1500)
    ]
    docs, labels = make_labelled_data(spark, examples, "toxic")
    model = fit_toxicity(docs.filter("doc_id < 1100"), labels.filter("doc_id < 500"))
    assert (
        accuracy(score_toxicity(docs.filter("doc_id >= 1100"), model), examples) > 0.98
    )
    assert_scores_depend_only_on_text(score_toxicity(odd_docs, model), odd_rows)


def test_toxicity_model_fits_without_labels(spark):
    rng = random.Random(10)
    examples = [
        (
            (generate_abusive_text(rng, ABUSIVE_TERMS[0]), 1)
            if i % 5 == 0
            else (generate_text(rng, 120), 0)
        )
        for i in range(600)
    ]
    docs, labels = make_labelled_data(spark, examples, "toxic")
    assert (
        accuracy(score_toxicity(docs, fit_toxicity(docs, labels.limit(0))), examples)
        > 0.95
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_classifier, score_quality), (fit_toxicity, score_toxicity)],
)
def test_fit_handles_edge_cases_and_empty_input(
    spark, no_docs, odd_docs, odd_rows, fit, score
):
    labels = odd_docs.selectExpr(
        "doc_id",
        "int(doc_id % 2) AS quality",
        "int(doc_id % 2) AS toxic",
        "'clash' AS text",
    )
    assert_scores_depend_only_on_text(score(odd_docs, fit(odd_docs, labels)), odd_rows)
    untrained_model = fit(no_docs, labels)
    assert score(no_docs, untrained_model).collect() == []
    assert_same_rows(
        score(odd_docs, untrained_model).select("score").distinct(), [(0.5,)]
    )
