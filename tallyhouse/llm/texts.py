"""Byte- and word-level text batches, and helpers that apply batch functions to Spark DataFrames via Arrow."""

import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import changes, sliding_window_integers, mix64, concat_ranges

# Bytes of text a task processes at a time. Task memory scales with this or the longest document, whichever is larger.
SLICE_BYTES = 2 << 20


def build_byte_class(characters: str, negate: bool = False) -> bytes:
    """Build a lookup table that flags whether each byte value is one of the given ASCII characters."""
    return bytes((chr(byte) in characters) != negate for byte in range(256))


# Two alternative byte classes for word characters. Both include all non-ASCII bytes.
NOT_SPACE = build_byte_class(string.whitespace, negate=True)
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The words in a batch: each word's byte range in `data`, and the index of each text's first word."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into an integer."""
        masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
        return (
            sliding_window_integers(self.data)[self.starts]
            & masks[np.minimum(self.ends - self.starts, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8)) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, chunk_counts)
        chunk_idx = concat_ranges(1, chunk_counts)
        tails = Words(
            self.data,
            self.starts[word_idx] + 8 * chunk_idx,
            self.ends[word_idx],
            self.offsets,
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tails.prefixes(8) + mix64(chunk_idx.astype(np.uint64))),
        )
        return mix64(hashes)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return an Arrow binary array with one element per word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )


@dataclass(frozen=True)
class Texts:
    """A batch of byte strings, stored as one contiguous buffer with offsets."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from the UTF-8 bytes of a string or binary column. Nulls become empty strings."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        array = (
            filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled
        )
        if not len(array):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return an Arrow binary array with one element per text."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only, preserving byte offsets."""
        return Texts(self.data.lower(), self.offsets)

    def holds(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to `byte_class`, a lookup table from `build_byte_class`."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def words(
        self, byte_class: bytes = NOT_SPACE, breaks: np.ndarray | None = None
    ) -> Words:
        """Split each text into maximal runs of `byte_class` bytes, also splitting before each offset in `breaks`."""
        in_word = self.holds(byte_class)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        if breaks is not None:
            continues_word[breaks] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into slices of about `target_bytes` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        changes((np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes)
    )
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text_columns(
    docs: DataFrame, func: Callable[[Texts], Mapping], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from each batch of texts, replacing existing columns of the same name.

    Only the text column is sent to the Python workers, and there is no shuffle.
    """
    output_schema = arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(Texts.from_arrow(texts[chunk])), output_schema)
            for chunk in slice_by_bytes(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic, or Spark duplicates the call in every filter on its output.
    temp_column = unique_column_name(docs, "measured")
    result_df = docs.withColumn(
        temp_column, compute_columns.asNondeterministic()(F.col("text").cast("binary"))
    )
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in output_schema.names}
    ).drop(temp_column)


def map_text_batches(
    docs: DataFrame, func: Callable[[Texts, pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Map each batch of documents to output rows by calling `func` with its texts and its record batch."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield pa.record_batch(
                    func(Texts.from_arrow(batch["text"][chunk]), batch[chunk]),
                    output_schema,
                )

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        map_batches, schema
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, the two columns that every operator requires."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
