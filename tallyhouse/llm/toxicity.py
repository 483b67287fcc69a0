"""Weakly supervised toxicity scoring: noisy labeling functions, a label model, then a linear classifier.

Each lexicon is a labeling function that fires when its term density exceeds a threshold. The label model estimates
the accuracy of the labeling functions and the correlations between them from their votes on the training documents.
Its posteriors are the soft labels for a logistic regression on the lexicons' unthresholded counts and densities.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.label_model import LabelModel, fit_label_model
from tallyhouse.llm.lexicons import (
    count_lexicon_hits,
    mine_lexicons,
    build_seed_lexicons,
    split_words,
)
from tallyhouse.llm.texts import (
    Texts,
    select_id_and_text,
    map_text_batches,
    with_text_columns,
)
from tallyhouse.llm.training import (
    get_consistent_labels,
    sample_labelled_documents,
    sample_by_hash,
    sigmoid,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# A labeling function fires if its lexicon has more than one hit per this many words.
VOTE_WORDS_PER_HIT = 400

# Vote pattern counts are collected to the driver. n labeling functions give up to 2**n patterns, so keep n small.
MAX_LABELING_FUNCTIONS = 20

# Hold out one in this many labelled documents from lexicon mining, to measure the labeling functions on unseen text.
_ANCHOR_INTERVAL = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The `lexicons` used as labeling functions, the fitted `label_model`, and the classifier's `weights`."""

    lexicons: Mapping[str, np.ndarray]
    label_model: LabelModel
    weights: np.ndarray


def _count_words_and_hits(
    texts: Texts, lexicons: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return one row per text: its word count, followed by its hit count for each lexicon."""
    words = split_words(texts)
    return np.column_stack(
        [np.diff(words.offsets), count_lexicon_hits(words, lexicons)]
    )


def _compute_votes(counts: np.ndarray) -> np.ndarray:
    return counts[:, 1:] * VOTE_WORDS_PER_HIT > counts[:, :1]


def _build_features(counts: np.ndarray) -> np.ndarray:
    hits = counts[:, 1:]
    hits_per_100_words = 100 * counts[:, 1:] / (counts[:, :1] + 100)
    return np.column_stack(
        [np.ones(len(counts)), np.log1p(hits), np.log1p(4 * hits_per_100_words)]
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Return the weights that minimise L2-regularised cross-entropy against soft `targets`, using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + l2_penalty * weights
        )
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    lexicons: Mapping[str, np.ndarray] | None = None,
    most_mined: tuple[int, int] = (10_000, 1_500),
    most_examples: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model to `docs`. `labels` holds a 0 or 1 in `column` for any subset of them, and may be empty.

    The labeling functions are the given `lexicons` (by default, common English abusive terms) plus lexicons mined
    from a sample of at most `most_mined` (clean, toxic) documents. The label model is fitted to the votes on all
    other documents, and the classifier to a sample of at most `most_examples` of those, labelled by the label model.

    Null labels, conflicting labels and labels with no matching document are ignored. A model fitted to no documents
    scores every text 0.5.
    """
    valid_labels = get_consistent_labels(docs, labels, column)
    mining_sample = materialize(
        sample_labelled_documents(
            docs,
            valid_labels.filter(f"pmod(xxhash64(doc_id), {_ANCHOR_INTERVAL}) > 0"),
            most_mined,
        )
    )
    all_lexicons = {
        **(build_seed_lexicons() if lexicons is None else lexicons),
        **mine_lexicons(mining_sample),
    }
    if len(all_lexicons) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"There are {len(all_lexicons)} lexicons, the mined ones included; merge some to get {MAX_LABELING_FUNCTIONS}"
        )
    bit_masks = 1 << np.arange(len(all_lexicons))

    def apply_labeling_functions(texts: Texts, batch: pa.RecordBatch) -> dict:
        counts = _count_words_and_hits(texts, all_lexicons)
        count_lists = to_list_array(
            counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1]
        )
        return {
            "doc_id": batch["doc_id"],
            "pattern": _compute_votes(counts) @ bit_masks,
            "tallies": count_lists,
        }

    remaining_docs = select_id_and_text(docs).join(
        F.broadcast(mining_sample.select("doc_id")), "doc_id", "left_anti"
    )
    votes = materialize(
        map_text_batches(
            remaining_docs,
            apply_labeling_functions,
            "doc_id bigint, pattern bigint, tallies array<int>",
        )
    )
    pattern_counts = (
        lookup(votes, valid_labels, ["doc_id"])
        .groupBy("pattern", "label")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    label_model = fit_label_model(
        pattern_counts["pattern"].to_numpy()[:, None] & bit_masks > 0,
        pattern_counts["count"].to_numpy(),
        pattern_counts["label"].to_numpy().astype(float),
    )

    examples = sample_by_hash(
        votes.groupBy("doc_id").agg(F.min("tallies").alias("tallies")),
        "doc_id",
        most_examples,
    )
    count_lists = examples.toArrow().sort_by("doc_id")["tallies"].combine_chunks()
    counts = (
        count_lists.flatten()
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, 1 + len(all_lexicons))
    )
    weights = _fit_logistic_regression(
        _build_features(counts), label_model.posterior(_compute_votes(counts))
    )
    return ToxicityModel(all_lexicons, label_model, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted`, which is 1 if `score` >= 0.5.

    Scores depend only on the text and require no shuffle. Null or empty text scores the same as text with no
    lexicon hits. Rows are scored independently, so duplicates get equal scores and empty input gives empty output.
    Existing `score` and `predicted` columns are replaced; all other columns pass through.
    """

    def score_batch(texts: Texts) -> dict:
        return {
            "score": sigmoid(
                (
                    _build_features(_count_words_and_hits(texts, model.lexicons))
                    * model.weights
                ).sum(axis=1)
            )
        }

    return with_text_columns(docs, score_batch, "score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
