"""Bounded, deterministic sampling of labelled documents for training classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.texts import select_id_and_text
from tallyhouse.operators.frames import union_by_name
from tallyhouse.scratch import materialize


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest hashes of the unique `key`, independently of partitioning."""
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 60))
    hash_range = 1 << 60
    # Without this prefilter, every task would send its own top `max_rows` rows to the single task that merges them.
    is_candidate = key_hash < int(
        hash_range * min(1, (2 * max_rows + 100) / max(df.count(), 1))
    )
    return df.filter(is_candidate).orderBy(key_hash).limit(max_rows)


def get_consistent_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return `doc_id` and `label` for each document whose non-null labels in `label_col` are all 0 or all 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    consensus = typed_labels.groupBy("doc_id").agg(
        *alias_columns(label="if(min(label) = max(label), min(label), NULL)")
    )
    doc_ids = select_id_and_text(docs).select("doc_id").distinct()
    return materialize(consensus.filter("label IN (0, 1)").join(doc_ids, "doc_id"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_label: tuple[int, int]
) -> DataFrame:
    """Return a stratified sample with one row of `doc_id`, `label` and full `text` per document.

    `labels` is the output of `get_consistent_labels`. `max_per_label` caps the sample size for labels 0 and 1.
    """
    sampled_labels = union_by_name(
        sample_by_hash(labels.filter(F.col("label") == label), "doc_id", max_rows)
        for label, max_rows in enumerate(max_per_label)
    )
    texts = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(*alias_columns(text="min(text)"))
