"""Test the distributed language models against in-memory reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.language_models import (
    count_words,
    score_documents,
    build_unigram_model,
)
from tallyhouse.llm.ppm import count_contexts, build_ppm_model
from tests.llm.support import frame, lower, generate_text, split
from tests.support.compare import assert_same_rows


def build_reference_ppm(train_texts: list[str | None], order: int):
    """Return a function that computes a text's log10 probability using byte-level PPM with escapes and exclusion."""

    def count_events(text):
        padded = b"\xff" * order + (text or "").encode() + b"\xff"
        return Counter(
            (padded[i - order : i], padded[i]) for i in range(order, len(padded))
        ).items()

    trie = defaultdict(Counter)
    for (context, byte), frequency in (
        event for text in train_texts for event in count_events(text)
    ):
        for start in range(order + 1):
            trie[context[start:]][byte] += frequency

    def get_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(
            None, (trie.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob *= len(byte_counts) / total
            excluded |= set(byte_counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        frequency * math.log10(get_probability(*event))
        for event, frequency in count_events(text)
    )


def build_reference_unigram(train_texts: list[str | None]):
    counts = Counter(
        token for text in train_texts for token in [*split(lower(text)), None]
    )

    def score_text(text):
        token_counts = [counts[token] for token in [*split(lower(text)), None]]
        score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), counts.total(), score

    return score_text


def test_ppm_score_matches_hand_computed_example(spark):
    model = build_ppm_model(
        count_contexts(frame(spark, [(1, "aab")]), order=1), order=1
    )
    # "b" escapes from the boundary context and is matched with "a" excluded. "c" escapes twice. The end marker needs
    # no escape because "c" never appeared as a context in training.
    expected_prob = (1 / 2 * 1 / 5) * (1 / 2 * 3 / 6 * 1 / 253) * (1 / 7)
    assert_same_rows(
        score_documents(frame(spark, [(2, "bc")]), model).select("score"),
        [(math.log10(expected_prob),)],
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(4, 1 << 22), (6, 5000)])
def test_edge_cases_match_reference_models(odd_docs, odd_rows, order, block_bytes):
    train_df = odd_docs.filter("doc_id % 2 = 0")
    train_texts = [
        text for doc_id, text in odd_rows if doc_id is not None and doc_id % 2 == 0
    ]
    models = build_unigram_model(count_words(train_df)), build_ppm_model(
        count_contexts(train_df, order), order
    )
    scores = score_documents(
        odd_docs, *models, block_bytes=block_bytes, cohort_blocks=10
    )
    unigram = build_reference_unigram(train_texts)
    ppm = build_reference_ppm(train_texts, order)
    expected = [(doc_id, *unigram(text), ppm(text)) for doc_id, text in odd_rows]
    assert_same_rows(scores.drop("code_bits", "bits_per_byte"), expected)


def test_next_byte_probabilities_sum_to_one(large):
    model = build_ppm_model(
        count_contexts(
            frame(large, [(1, generate_text(random.Random(2), 500))]), order=3
        ),
        order=3,
    )
    contexts = [
        int.from_bytes(context) for context in (b"the", b"zhe", b"zze", b"\0\0\0")
    ]
    keys = large.createDataFrame(
        [(256 * context + byte,) for context in contexts for byte in range(256)],
        "key bigint",
    )
    by_context = (
        model.values(keys)
        .selectExpr("key div 256 AS context", "pow(10, value) AS chance")
        .groupBy("context")
    )
    assert_same_rows(by_context.sum("chance"), [(context, 1.0) for context in contexts])


def test_saved_model_scores_held_out_prose_better_than_noise(spark, tmp_path):
    rng = random.Random(4)
    train_df = frame(spark, enumerate(generate_text(rng, 200) for _ in range(50)))
    count_contexts(train_df).write.parquet(str(tmp_path / "model"))
    held_out_text = generate_text(rng, 200)
    docs = frame(
        spark,
        [
            (0, held_out_text),
            (1, "".join(rng.sample(held_out_text, len(held_out_text)))),
        ],
    )
    scores = score_documents(
        docs, build_ppm_model(spark.read.parquet(str(tmp_path / "model")))
    )
    prose_bpb, noise_bpb = (
        row.bits_per_byte for row in scores.orderBy("doc_id").collect()
    )
    assert prose_bpb < 3 and noise_bpb > 2 * prose_bpb


def test_handles_empty_inputs(spark, no_docs):
    models = build_unigram_model(count_words(no_docs)), build_ppm_model(
        count_contexts(no_docs)
    )
    assert score_documents(no_docs, *models).count() == 0
    scores = score_documents(frame(spark, [(1, "ab c")]), *models)
    assert_same_rows(
        scores.select("n_known", "base_score", "code_bits"), [(0, 0.0, 40.0)]
    )
