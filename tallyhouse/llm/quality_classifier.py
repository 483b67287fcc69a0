"""Train a byte-level convolutional network to classify document quality, and score documents with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_texts,
    train_network,
)
from tallyhouse.llm.texts import Texts, map_text_batches, with_text_columns
from tallyhouse.llm.training import get_consistent_labels, sample_labelled_documents


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    most_per_label: int = 4000,
    chunks_per_text: int = 8,
) -> ByteNetwork:
    """Train a binary classifier on the 0/1 values in `column` of `labels`, joined to documents on `doc_id`.

    Training samples at most `most_per_label` documents per label, each represented by `chunks_per_text` evenly
    spaced chunks. With the defaults, the sample is at most 8 MB regardless of corpus size.

    Null labels, conflicting labels and labels without a matching document are ignored. Duplicate rows count once.
    If only one class is present, every text gets the same score; with no labels at all, that score is 0.5.
    """

    def sample_chunks(texts: Texts, batch: pa.RecordBatch) -> dict:
        chunks, offsets = chunk_texts(texts)
        midpoints = (np.arange(chunks_per_text) + 0.5) / chunks_per_text
        chunk_indices = offsets[:-1, None] + (
            np.diff(offsets)[:, None] * midpoints
        ).astype(np.int64)
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "chunks": [row.tobytes() for row in chunks[chunk_indices]],
        }

    sample = sample_labelled_documents(
        docs,
        get_consistent_labels(docs, labels, column),
        (most_per_label, most_per_label),
    )
    examples = (
        map_text_batches(
            sample, sample_chunks, "doc_id bigint, label int, chunks binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    chunks = np.frombuffer(Texts.from_arrow(examples["chunks"]).data, np.uint8)
    return train_network(
        chunks.reshape(-1, chunks_per_text, CHUNK_BYTES), examples["label"].to_numpy()
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `score`, the probability of label 1 for the full text, and `predicted`, which is 1 if `score` >= 0.5.

    Scores depend only on the text and require no shuffle. Null text is treated as empty, and empty text is scored
    as one chunk of padding. Rows are scored independently, so duplicates get the same score and empty input gives
    empty output. Other columns pass through, but any with the same name as an output column are overwritten.
    """
    scored = with_text_columns(
        docs, lambda texts: {"score": network.probabilities(texts)}, "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
