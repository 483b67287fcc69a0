"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import to_list_array, concat_ranges
from tallyhouse.llm.bin_packing import PackingResult, pack_items
from tallyhouse.llm.texts import Texts, select_id_and_text, map_text_batches
from tallyhouse.llm.tokenizer import TokenIds, Tokenizer
from tallyhouse.scratch import materialize


def _pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    def tokenize_and_split(texts: Texts, batch: pa.RecordBatch) -> dict:
        token_ids = tokenizer.encode(texts).ended_with(end_id)
        piece_counts = -(-np.diff(token_ids.offsets) // capacity)
        doc_index = np.repeat(np.arange(len(texts)), piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        pieces = TokenIds(
            token_ids.values,
            np.append(
                token_ids.offsets[doc_index] + piece_index * capacity,
                len(token_ids.values),
            ),
        )
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": piece_index * capacity,
            "length": np.diff(pieces.offsets),
            "ids_crc32": pieces.checksums(),
            "ids": to_list_array(pieces.values.view(np.int32), pieces.offsets),
        }

    schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return map_text_batches(select_id_and_text(docs), tokenize_and_split, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
    partition_items: int = 25_000,
) -> PackingResult:
    """Tokenize each document, append `end_id`, and pack the result into sequences of at most `capacity` tokens.

    Longer documents are split into pieces of `capacity` tokens plus a remainder. The placements have one row per
    piece: `doc_id`, the zero-based `piece` index, its `start` in the document, `length`, `ids_crc32`, `ids` (if
    `with_ids` is set), and its `sequence_id` and `offset` in that sequence. Bin packing uses only the lengths; see
    `pack_items`.

    A null or empty text yields one piece containing only `end_id`. Every row is packed, including rows with null or
    duplicate ids, and pieces of equal length are assigned in read order. Other columns are ignored. Empty input
    gives no placements.
    """
    pieces = _pieces(docs, tokenizer, capacity, end_id, with_ids)
    items = materialize(pieces.withColumn("item", F.monotonically_increasing_id()))
    packing = pack_items(items, capacity, partition_items)
    placements = items.join(packing.placements, "item").select(
        *pieces.columns, *alias_columns(sequence_id="bin"), "offset"
    )
    return PackingResult(placements, packing.certificates)


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = placements.groupBy("sequence_id").agg(
        *alias_columns(pieces="array_sort(collect_list(struct(offset, doc_id, ids)))")
    )
    return sorted_pieces.select(
        "sequence_id",
        *alias_columns(
            ids="flatten(pieces.ids)", doc_ids="pieces.doc_id", offsets="pieces.offset"
        ),
    )
