"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the documents retained by the previous stage, and the corpus directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns, including extra ones,
and all stages accept empty input. See the operators' docstrings for more on edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    load_corpus_tokenizer,
    in_fold,
    read_corpus_table,
)
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tallyhouse.llm.repeated_passages import find_repeated_passages
from tallyhouse.llm.sketches import SimilarityConfig
from tallyhouse.scratch import new_scratch_path


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting all non-text columns in a `row` struct so operators cannot overwrite them."""
    extra_columns = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", F.struct(*extra_columns).alias("row"))


def _restore_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten the `row` struct to restore the original columns of `docs`."""
    return nested_df.select(
        *(
            name if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a byte-level neural classifier trained on two thirds of the labels.

    Null text is scored as empty, and duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    classifier = fit_quality_classifier(
        docs.filter(~in_fold(1, 3)), read_corpus_table(spark, sf_dir, "labels")
    )
    return _restore_columns(
        score_quality(_nest_extra_columns(docs), classifier).filter("predicted = 1"),
        docs,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents linked by 80% five-word shingle similarity, keeping the smallest ID in each cluster.

    Rows with no words or a null ID are not clustered and are kept. Rows with the same ID and text are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller ID, and update `n_chars`.

    Removed spans align to character boundaries, and documents left empty are dropped. Rows with nothing to remove,
    including those with null or empty text or a null ID, are returned unchanged.
    """
    spans_df = find_repeated_passages(
        _nest_extra_columns(docs), length=50, whole_characters=True
    )
    has_repeats = F.size("spans") > 0
    trimmed_df = spans_df.withColumn("text", F.col("kept_bytes").cast("string")).filter(
        ~has_repeats | (F.col("text") != "")
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = F.when(has_repeats, text_length).otherwise(
            F.col("row.n_chars")
        )
        trimmed_df = trimmed_df.withColumn(
            "row", F.col("row").withField("n_chars", updated_n_chars)
        )
    return _restore_columns(trimmed_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from benchmark items.

    Null or empty text counts as uncontaminated, and duplicate rows are kept or dropped together.
    """
    flagged_df = find_contamination(
        _nest_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document chunk with its token `ids`.

    Null or empty text yields only the EOS token. Use `assemble_sequences` to get one row per sequence.
    """
    return pack_documents(
        docs, load_corpus_tokenizer(spark), SEQUENCE_LENGTH, EOS_TOKEN_ID
    ).placements


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus's `documents` table, writing each stage's output to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
