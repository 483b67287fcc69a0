"""A corpus as one stream of token ids in order of `doc_id`, stored in patched frame-of-reference blocks.

The stream is cut into parts, one file each, and these into segments of whole documents. A segment is the
binary format of `pfor` beside the ids and lengths of its documents. Segments are the rows of uncompressed
Parquet files, so that Spark commits them on any file system and a repeated task leaves nothing behind.

    segments/   part, start within the part, n_tokens, doc_ids, lengths, blocks
    parts/      part, and the part_start in the whole stream; written last, so it marks a finished corpus
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm import pfor
from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets
from tallyhouse.llm.blocks import WIDE_ROW_OPTIONS
from tallyhouse.llm.texts import Texts, arrow_schema, select_id_and_text, slice_by_bytes
from tallyhouse.llm.tokenizer import TokenIds, Tokenizer

SEGMENT_SCHEMA = "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, blocks binary"
PART_SCHEMA = "part int, part_start bigint"


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    location: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the token ids to a new directory.

    A null or empty text produces only `end_id`. Every row is written: null ids sort first, and rows that share
    an id are ordered deterministically by a hash of their text. Other columns are ignored. Empty input gives an
    empty corpus.
    """
    output_schema = arrow_schema(SEGMENT_SCHEMA)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            token_ids = tokenizer.encode(Texts.from_arrow(rows["text"])).ended_with(
                end_id
            )
            segment = {
                "part": rows["part"][:1],
                "start": [start],
                "n_tokens": [len(token_ids.values)],
                "doc_ids": to_list_array(rows["doc_id"], [0, len(rows)]),
                "lengths": [np.diff(token_ids.offsets)],
                "blocks": [pfor.encode(token_ids.values, percentile)],
            }
            yield pa.record_batch(segment, output_schema)
            start += len(token_ids.values)

    # Salt with the source partition id so that many identical rows can still be spread over several parts.
    keyed_df = select_id_and_text(docs).select(
        "*", *alias_columns(content="xxhash64(text)", origin="spark_partition_id()")
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "content", "origin"
    ).sortWithinPartitions("doc_id", "content")
    partitioned_df = sorted_df.select(
        "doc_id", "text", *alias_columns(part="spark_partition_id()")
    )
    writer = partitioned_df.mapInArrow(encode_segments, SEGMENT_SCHEMA).write.options(
        **WIDE_ROW_OPTIONS
    )
    writer.parquet(f"{location}/segments", compression="none")

    # An unpartitioned window is safe here because there is only one row per file.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    segments_df = docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(
        f"{location}/segments"
    )
    parts_df = segments_df.groupBy("part").agg(*alias_columns(n_tokens="sum(n_tokens)"))
    part_starts_df = parts_df.select(
        "part",
        *alias_columns(
            part_start=F.coalesce(F.sum("n_tokens").over(preceding_parts), F.lit(0))
        ),
    )
    part_starts_df.write.parquet(f"{location}/parts")


def _read_segments(spark: SparkSession, location: str) -> DataFrame:
    """Read the segments, with `start` as an offset into the full stream. The broadcast holds 12 bytes per file."""
    parts_df = spark.read.schema(PART_SCHEMA).parquet(f"{location}/parts")
    segments_df = (
        spark.read.schema(SEGMENT_SCHEMA)
        .parquet(f"{location}/segments")
        .join(F.broadcast(parts_df), "part")
    )
    return segments_df.withColumn("start", F.expr("part_start + start"))


def read_token_files(
    spark: SparkSession, location: str, with_ids: bool = True
) -> DataFrame:
    """Decode a corpus into each `doc_id` with its stream offset `start`, `n_tokens`, `ids_crc32` and optional `ids`."""
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    output_schema = arrow_schema(schema)

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, lengths, blocks in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            token_ids = TokenIds(
                pfor.decode(blocks.as_py()),
                lengths_to_offsets(lengths.values.to_numpy()),
            )
            documents = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + token_ids.offsets[:-1],
                "n_tokens": lengths.values,
                "ids_crc32": token_ids.checksums(),
                "ids": to_list_array(
                    token_ids.values.view(np.int32), token_ids.offsets
                ),
            }
            yield pa.record_batch(documents, output_schema)

    return (
        _read_segments(spark, location)
        .select("start", "doc_ids", "lengths", "blocks")
        .mapInArrow(decode_segments, schema)
    )


def read_token_range(
    spark: SparkSession, location: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`), returning the `start` and `ids` of each segment's overlap with it."""

    @F.udf("array<int>", useArrow=True)
    def decode_overlap(blocks: bytes, segment_start: int) -> list[int]:
        return pfor.decode(
            blocks, max(start - segment_start, 0), stop - segment_start
        ).tolist()

    overlapping_df = _read_segments(spark, location).filter(
        (F.col("start") < stop) & (F.expr("start + n_tokens") > start)
    )
    return overlapping_df.select(
        *alias_columns(
            start=F.greatest("start", F.lit(start)),
            ids=decode_overlap("blocks", "start"),
        )
    )
