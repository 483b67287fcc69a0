"""Substring deduplication with suffix arrays: remove passages that already appear in an earlier document.

A window is the fixed-length substring that starts at a given byte. A suffix array of the whole corpus would be
several times its size, so suffixes are sharded in a way that co-locates identical windows:

1. A window's anchor (minimizer) is the minimum hash over its substrings of about half its length. Identical windows
   share an anchor, and adjacent ones usually do, so a text splits into pieces: runs of windows with the same anchor.
2. Anchors are counted across the corpus. A piece with a unique anchor cannot contain a duplicate and is filtered out.
3. The remaining pieces are deduplicated within each block and shuffled by anchor. To avoid skew, the pieces of a hot
   anchor are first split into single windows, which are sharded by a hash of their own bytes.
4. Each shard sorts the suffixes of its pieces one bucket at a time. Identical windows are then adjacent, and each is
   flagged if it also appears in a document with a smaller id.

Hashes only determine where bytes are compared, so hash collisions cannot affect the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    distinct,
    sliding_window_integers,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_span_list_array,
    segment_sums,
)
from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Block,
    BlockStore,
    RequestHandler,
    Topic,
)
from tallyhouse.llm.suffix_array import SuffixSorter
from tallyhouse.llm.texts import Texts, unique_column_name
from tallyhouse.scratch import materialize

# Capped so that a 32-bit mask can flag which of a piece's windows are repeated.
MAX_WINDOWS_PER_PIECE = 32

# Maximum fan-in of a shard, in blocks. A larger corpus needs a second shuffle, between cohorts of this size.
COHORT_BLOCKS = 16_384

# Splitting pieces into single windows inflates their size about 14x, and in a large corpus every common phrase would
# pass a low threshold. An anchor is therefore only treated as a hot key once it has enough pieces to fill a shard.
PIECES_PER_SHARD = BLOCK_BYTES // (MAX_WINDOWS_PER_PIECE // 2)

# Number of windows hashed per batch, small enough for the hashes to stay in the CPU cache.
_HASH_BATCH_WINDOWS = 1 << 14

_SINGLE, _REPEATED, _CROWDED = range(3)


@dataclass(frozen=True)
class _Pieces:
    """Runs of consecutive windows in a block, each with a start offset, window count, shard key and `doc_id`."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Pieces":
        return _Pieces(
            self.starts[index],
            self.windows[index],
            self.keys[index],
            self.doc_ids[index],
        )

    def cut(self, most: np.ndarray | int) -> tuple["_Pieces", np.ndarray]:
        """Split the pieces into parts of at most `most` windows. Return the parts and each one's parent index."""
        part_counts = -(-self.windows // most)
        parent_idx = np.repeat(np.arange(len(part_counts)), part_counts)
        parents = self[parent_idx]
        step = np.broadcast_to(most, len(part_counts))[parent_idx]
        part_offsets = concat_ranges(0, part_counts) * step
        window_counts = np.minimum(parents.windows - part_offsets, step)
        return (
            _Pieces(
                parents.starts + part_offsets,
                window_counts,
                parents.keys,
                parents.doc_ids,
            ),
            parent_idx,
        )


def _compute_anchors(byte_ngrams: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of each window, given the 8-byte n-gram at every offset of a range of text."""
    substring_length = 8 * max(1, length // 16)
    hashes = np.zeros(len(byte_ngrams) - substring_length + 8, np.uint64)
    for shift in range(0, substring_length, 8):
        hashes ^= hashes >> 29
        hashes += byte_ngrams[shift : shift + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
    width = 1
    target_width = length - substring_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _split_by_anchor(block: Block, length: int) -> _Pieces:
    """Group windows into pieces keyed by anchor, skipping windows that cross documents or have a null `doc_id`."""
    texts = block.texts
    doc_ids = block.rows.field("doc_id")
    byte_ngrams = sliding_window_integers(texts.data)
    n_windows = max(len(texts.data) - length + 1, 0)
    window_ends = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[texts.offsets] = is_start[window_ends] = is_start[
        ::_HASH_BATCH_WINDOWS
    ] = True
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, n_windows, _HASH_BATCH_WINDOWS):
        batch_end = min(batch_start + _HASH_BATCH_WINDOWS, n_windows)
        hashes = _compute_anchors(
            byte_ngrams[batch_start : batch_end + length - 8].copy(), length
        )
        is_start[batch_start + 1 : batch_end] |= hashes[1:] != hashes[:-1]
        anchors.append(hashes[is_start[batch_start:batch_end]])
    starts = np.flatnonzero(is_start[:n_windows])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
    )
    keys = mix64(np.concatenate(anchors)).view(np.int64)
    runs = _Pieces(
        starts,
        np.diff(starts, append=n_windows),
        keys,
        doc_ids.fill_null(0).to_numpy()[text_idx],
    )
    is_valid = (starts < window_ends[text_idx]) & doc_ids.is_valid().to_numpy(
        zero_copy_only=False
    )[text_idx]
    return runs[is_valid].cut(MAX_WINDOWS_PER_PIECE)[0]


def _serialize_pieces(texts: Texts, pieces: _Pieces, length: int) -> np.ndarray:
    """Serialize each piece as a fixed-width row: its zero-padded text, with the window count in the last byte."""
    width = length + MAX_WINDOWS_PER_PIECE
    rows = sliding_window_view(
        np.frombuffer(texts.data + bytes(width), np.uint8), width
    )[pieces.starts]
    rows *= (np.arange(width) < np.arange(length - 1, width)[:, None])[pieces.windows]
    rows[:, -1] = pieces.windows
    return rows


def _deduplicate_pieces(
    contents: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows, keeping a copy with the smallest `doc_id`. Return the kept indices and the inverse mapping."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(contents).ravel())]
    encoded = pa.Array.from_buffers(
        pa.binary(contents.shape[1]), len(contents), buffers
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    candidate_idx = np.flatnonzero(doc_ids == min_doc_ids[inverse])
    unique_idx = np.zeros(len(min_doc_ids), np.int64)
    np.maximum.at(unique_idx, inverse[candidate_idx], candidate_idx)
    return unique_idx, inverse


class _DeduplicatedPieces:
    """A block's deduplicated candidate pieces, with the inverse mappings that propagate results to every copy."""

    def __init__(self, block: Block, length: int, anchor_topic: Topic):
        pieces = _split_by_anchor(block, length)
        anchors, inverse = distinct(pieces.keys)
        statuses = anchor_topic.answers(block.inbox, anchors)[inverse]
        self._pieces = pieces[statuses != _SINGLE]
        is_hot = statuses[statuses != _SINGLE] == _CROWDED
        unique_idx, self._piece_places = _deduplicate_pieces(
            _serialize_pieces(block.texts, self._pieces, length), self._pieces.doc_ids
        )
        self._distinct = self._pieces[unique_idx]
        is_hot = is_hot[unique_idx]

        self._parts, self._part_sources = self._distinct.cut(
            np.where(is_hot, 1, MAX_WINDOWS_PER_PIECE)
        )
        hot_idx = np.flatnonzero(is_hot[self._part_sources])
        byte_ngrams = sliding_window_integers(block.texts.data)
        keys = np.zeros(len(hot_idx), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            keys = mix64(keys + byte_ngrams[self._parts.starts[hot_idx] + offset])
        self._parts.keys[hot_idx] = keys.view(np.int64)

        contents = _serialize_pieces(block.texts, self._parts, length)
        unique_idx, self._part_places = _deduplicate_pieces(
            contents, self._parts.doc_ids
        )
        self.sent = self._parts[unique_idx]
        self.contents = contents[unique_idx]

    def repeated_windows(self, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last window start of each run of repeated windows, given a mask per sent piece."""

        def propagate_masks(
            masks: np.ndarray, originals: _Pieces, copies: _Pieces, inverse: np.ndarray
        ) -> np.ndarray:
            return np.where(
                copies.doc_ids > originals.doc_ids[inverse],
                (1 << copies.windows) - 1,
                masks[inverse],
            )

        part_masks = propagate_masks(masks, self.sent, self._parts, self._part_places)
        merged_masks = np.zeros(len(self._distinct.starts), np.int64)
        shifts = self._parts.starts - self._distinct.starts[self._part_sources]
        np.add.at(merged_masks, self._part_sources, part_masks << shifts)
        masks = propagate_masks(
            merged_masks, self._distinct, self._pieces, self._piece_places
        )

        def bits_to_offsets(bits: np.ndarray) -> np.ndarray:
            set_bits = np.flatnonzero(
                np.unpackbits(
                    bits.astype("<u4").view(np.uint8), bitorder="little"
                ).view(bool)
            )
            return (
                self._pieces.starts[set_bits // MAX_WINDOWS_PER_PIECE]
                + set_bits % MAX_WINDOWS_PER_PIECE
            )

        return bits_to_offsets(masks & ~(masks << 1)), bits_to_offsets(
            masks & ~(masks >> 1)
        )


def _make_anchor_count_handler(crowd: int) -> RequestHandler:
    def merge_counts(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = distinct(requests["key"])
        return (
            np.rec.fromarrays(
                [keys, np.bincount(inverse, requests["count"])], names="key, count"
            ),
            inverse,
        )

    def classify_anchors(requests: np.ndarray) -> np.ndarray:
        merged, inverse = merge_counts(requests)
        return np.select(
            [merged["count"] == 1, merged["count"] < crowd],
            [_SINGLE, _REPEATED],
            _CROWDED,
        )[inverse]

    return RequestHandler(classify_anchors, merge_counts, lambda statuses, *_: statuses)


def _mark_repeated_windows(requests: np.ndarray, length: int) -> np.ndarray:
    """Return a bitmask per piece in a shard, flagging windows that also appear in a document with a smaller id."""
    unique_idx, inverse = _deduplicate_pieces(requests["contents"], requests["doc_id"])
    contents = requests["contents"][unique_idx]
    window_counts = contents[:, -1].astype(np.int64)
    sizes = window_counts + length - 1
    sorter = SuffixSorter(
        contents[np.arange(contents.shape[1]) < sizes[:, None]].tobytes()
    )
    starts = concat_ranges(lengths_to_offsets(sizes)[:-1], window_counts)
    min_doc_ids = np.repeat(requests["doc_id"][unique_idx], window_counts)
    for bucket in sorter.buckets(starts):
        group_starts = np.flatnonzero(
            ~sorter.agrees_with_previous(starts[bucket], length)
        )
        group_min_ids = np.minimum.reduceat(min_doc_ids[bucket], group_starts)
        min_doc_ids[bucket] = np.repeat(
            group_min_ids, np.diff(group_starts, append=len(bucket))
        )

    masks = np.zeros(len(requests), np.uint32)
    first_window = lengths_to_offsets(window_counts)[inverse]
    counts = window_counts[inverse]
    doc_ids = requests["doc_id"].copy()
    for window in range(MAX_WINDOWS_PER_PIECE):
        active_idx = np.flatnonzero(counts > window)
        masks[
            active_idx[
                min_doc_ids[first_window[active_idx] + window] < doc_ids[active_idx]
            ]
        ] |= np.uint32(1 << window)
    return masks


def _make_repeat_handler(length: int) -> RequestHandler:
    def deduplicate_requests(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique_idx, inverse = _deduplicate_pieces(
            requests["contents"], requests["doc_id"]
        )
        return requests[unique_idx], inverse

    def propagate_masks(
        masks: np.ndarray, originals: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        full_masks = (1 << copies["contents"][:, -1].astype(np.int64)) - 1
        return np.where(copies["doc_id"] > originals["doc_id"], full_masks, masks)

    return RequestHandler(
        lambda requests: _mark_repeated_windows(requests, length),
        deduplicate_requests,
        propagate_masks,
    )


def _remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Merge a block's sorted spans and remove them from its texts."""
    starts, ends, text_idx = merge_spans(
        starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1
    )
    gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(texts.data)], strict=True)
    removed_sizes = segment_sums(
        ends - starts, np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )
    kept_texts = Texts(
        b"".join(texts.data[start:end] for start, end in gaps),
        texts.offsets - lengths_to_offsets(removed_sizes),
    )
    return {
        "spans": to_span_list_array(
            starts - texts.offsets[text_idx],
            ends - texts.offsets[text_idx],
            text_idx,
            len(texts),
        ),
        "kept_bytes": kept_texts.to_arrow().cast(pa.binary()),
    }


def _align_to_char_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries."""
    is_continuation = np.frombuffer(texts.data + b"\0", np.uint8) >> 6 == 2
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def find_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    cohort_blocks: int = COHORT_BLOCKS,
    crowd: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Find and remove the substrings of `length` UTF-8 bytes that also appear in a document with a smaller id.

    `text` is replaced by `spans`, the maximal half-open byte ranges covered by such substrings, and `kept_bytes`,
    the remaining bytes. With `whole_characters`, spans are expanded to character boundaries. Substrings never
    cross documents, and are matched against the input, not the deduplicated output. An anchor with at least
    `crowd` pieces is a hot key. The last three arguments bound task memory and do not affect the result.

    A null text has no spans and null `kept_bytes`. A text shorter than `length` is kept intact, and a very long one
    gets its own block. Duplicates within a document, or among rows that share an id, are not removed. Rows with a
    null id are excluded from matching. There is one output row per input row, so empty input gives empty output.
    Other columns pass through, unless they have the same name as an output column, which replaces them.
    """
    if length < 8:
        raise ValueError("Passages must be at least eight bytes long")
    passthrough_columns = [name for name in docs.columns if name.lower() != "text"]
    positional_df = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    column_aliases = {name.lower(): f"c{i}" for i, name in enumerate(docs.columns)}
    input_df = positional_df.select(
        F.col(column_aliases["doc_id"]).cast("bigint").alias("doc_id"),
        F.col(column_aliases["text"]).alias("text"),
        F.struct(
            *(name for name in positional_df.columns if name != column_aliases["text"])
        ).alias("others"),
    )
    blocks = BlockStore(input_df, block_bytes)
    n_cohorts = blocks.size // (cohort_blocks * block_bytes) + 1
    # 32 bits are enough to distinguish anchors within a shard, but a second shuffle needs the full 64-bit key.
    anchor_dtype = np.dtype(
        {
            "names": ["key", "count"],
            "formats": ["<u4", "<u2"] if n_cohorts == 1 else ["<i8", "<u4"],
        }
    )
    piece_dtype = np.dtype(
        [
            ("key", "<i8"),
            ("doc_id", "<i8"),
            ("contents", "u1", length + MAX_WINDOWS_PER_PIECE),
        ]
    )
    anchor_topic = Topic(
        "anchors",
        blocks.shards(4 * block_bytes * n_cohorts),
        anchor_dtype,
        np.dtype("u1"),
        False,
        n_cohorts,
    )
    piece_topic = Topic(
        "pieces",
        blocks.shards(block_bytes * n_cohorts),
        piece_dtype,
        np.dtype("<u4"),
        True,
        n_cohorts,
    )

    def send_anchors(block: Block) -> pa.Table:
        anchors, counts = np.unique(
            _split_by_anchor(block, length).keys, return_counts=True
        )
        counts = np.minimum(counts, np.iinfo(anchor_dtype["count"]).max)
        return anchor_topic.ask(
            block.number, anchors, np.rec.fromarrays([anchors, counts], anchor_dtype)
        )

    def prepare_pieces(block: Block) -> tuple[_DeduplicatedPieces, np.ndarray]:
        deduplicated = _DeduplicatedPieces(block, length, anchor_topic)
        return deduplicated, deduplicated.sent.keys % (piece_topic.shards * n_cohorts)

    def send_pieces(block: Block) -> pa.Table:
        deduplicated, keys = prepare_pieces(block)
        requests = np.rec.fromarrays(
            [keys, deduplicated.sent.doc_ids, deduplicated.contents], piece_dtype
        )
        return piece_topic.ask(block.number, keys, requests)

    def remove_repeats(block: Block) -> dict:
        deduplicated, keys = prepare_pieces(block)
        starts, last_starts = deduplicated.repeated_windows(
            piece_topic.answers(block.inbox, keys)
        )
        spans = starts, last_starts + length
        if whole_characters:
            spans = _align_to_char_boundaries(block.texts, *spans)
        is_null = block.rows.field("text").is_null()
        return {
            "others": block.rows.field("others"),
            "missing": is_null,
            **_remove_spans(block.texts, *spans),
        }

    statuses_df = materialize(
        anchor_topic.solve(blocks.send(send_anchors), _make_anchor_count_handler(crowd))
    )
    masks_df = piece_topic.solve(
        blocks.receive(statuses_df, send_pieces, MESSAGE_SCHEMA),
        _make_repeat_handler(length),
    )
    schema = StructType.fromDDL(
        "missing boolean, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
    )
    schema = StructType([input_df.schema["others"], *schema]).toNullable()
    spans_df = blocks.receive(statuses_df.unionByName(masks_df), remove_repeats, schema)

    temp_column = unique_column_name(docs, "found")
    result_struct = F.struct(
        "spans", F.when(~F.col("missing"), F.col("kept_bytes")).alias("kept_bytes")
    )
    result_df = spans_df.select("others.*", result_struct).toDF(
        *passthrough_columns, temp_column
    )
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in ("spans", "kept_bytes")}
    ).drop(temp_column)
