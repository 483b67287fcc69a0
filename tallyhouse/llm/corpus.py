"""Helpers to read corpus tables, load the tokenizer and assign documents to holdout folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tokenizer import Tokenizer
from tallyhouse.sources.tables import table_location

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels` or `benchmark` (items that must be excluded from training)."""
    return spark.read.parquet(table_location(data_dir, name))


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the tokenizer used by the built-in jobs from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return Tokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
