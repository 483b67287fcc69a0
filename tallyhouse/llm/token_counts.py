"""Cached token counting, so that the same content is never encoded twice by the same tokenizer."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.texts import select_id_and_text, map_text_batches
from tallyhouse.llm.tokenizer import Tokenizer
from tallyhouse.operators.joins import lookup, prefilter_by_keys
from tallyhouse.scratch import materialize
from tallyhouse.storage.files import Folder

COUNT_SCHEMA = "content_digest binary, n_tokens bigint"


class TokenCountCache:
    """Cached token counts for one tokenizer version, stored in a Parquet table partitioned by version.

    The table is append-only. Concurrent jobs may write duplicate rows for a digest, but with the same count.
    """

    def __init__(self, spark: SparkSession, location: str, tokenizer: Tokenizer):
        self._spark = spark
        self._partition = Folder(spark, location).create(
            f"tokenizer_digest={tokenizer.version}"
        )

    def read(self) -> DataFrame:
        """Return the `content_digest` and `n_tokens` of every cache entry."""
        return self._spark.read.schema(COUNT_SCHEMA).parquet(self._partition)

    def append(self, counts_df: DataFrame) -> None:
        """Append token counts to the cache."""
        counts_df.write.mode("append").parquet(self._partition)


def _with_content_digest(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Normalise each text in ways that cannot change its token count, and add the SHA-256 digest of the result."""
    content = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(content).cast("bigint")
    if tokenizer.by_word:
        content = F.trim(
            F.regexp_replace(content, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
        )
    normalised_df = select_id_and_text(docs).select(
        "doc_id", *alias_columns(n_bytes=n_bytes, text=content)
    )
    return normalised_df.withColumn("content_digest", F.unhex(F.sha2("text", 256)))


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_location: str, limit: int = 2048
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes` and `n_tokens`, with `over_limit` and `was_cached` flags.

    Cache misses are deduplicated by content before encoding, and their counts are appended to the cache.
    If the tokenizer ignores whitespace, texts that differ only in whitespace share a cache entry.

    A null text is treated as empty, and long texts are not truncated. There is one output row per input row,
    regardless of id; other columns are ignored. Empty input gives an empty result and leaves the cache unchanged.
    """
    cache = TokenCountCache(docs.sparkSession, cache_location, tokenizer)
    contents_df = _with_content_digest(docs, tokenizer)
    metadata_df = materialize(contents_df.drop("text"))
    digests_df = materialize(metadata_df.select("content_digest").distinct())
    misses_df = materialize(
        digests_df.join(cache.read(), "content_digest", "left_anti")
    )
    if not misses_df.isEmpty():
        # Duplicates are combined map-side, so even a text that makes up a third of the corpus reaches Python once.
        candidates_df = prefilter_by_keys(
            contents_df.select("content_digest", "text"), misses_df
        ).dropDuplicates(["content_digest"])
        cache.append(
            map_text_batches(
                candidates_df.join(misses_df.hint("shuffle_hash"), "content_digest"),
                lambda texts, batch: {
                    "content_digest": batch["content_digest"],
                    "n_tokens": np.diff(tokenizer.encode(texts).offsets),
                },
                COUNT_SCHEMA,
            )
        )
    counts_df = cache.read().join(digests_df, "content_digest", "left_semi").distinct()
    flagged_df = counts_df.join(
        misses_df.withColumn("missed", F.lit(True)), "content_digest", "left"
    )
    return lookup(metadata_df, materialize(flagged_df), ["content_digest"]).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        *alias_columns(
            over_limit=F.col("n_tokens") > limit, was_cached="missed IS NULL"
        ),
    )
