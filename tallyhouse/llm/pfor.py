"""Patched frame-of-reference coding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are cut into blocks of 256, the last filled up with its final value. A block stores each value's distance
from the block's minimum, in as many bits as a chosen percentile of the distances needs. The bits that the
larger ones lose are kept in exception lists. All numbers are little-endian, and the sections follow each other:

    header      "PFOR", the bytes per exception (4), the number of values (8)
    index       per block, and once more for the end: first word (4), first exception (4), minimum (4), width (1)
    words       per block, 8 words of 32 bits for each bit of its width; values fill them from the lowest bit
    places      per exception, its place in its block (1)
    excesses    per exception, the bits above its block's width
"""

import struct

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, owners

BLOCK_SIZE = 256
MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIQ"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("word", "<u4"), ("exception", "<u4"), ("minimum", "<u4"), ("width", "u1")]
)
_WORD_BITS = 32
_WORDS_PER_BIT = BLOCK_SIZE // _WORD_BITS


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack blocks of the same bit width. Every 32 values occupy `width` words."""
    lanes = np.ascontiguousarray(
        (blocks & ((1 << width) - 1)).reshape(-1, _WORD_BITS).T
    )
    words = np.zeros((width, lanes.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        words[word_index] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] |= lane >> (_WORD_BITS - shift)
    return words.T.reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane_index in range(_WORD_BITS):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        lanes[lane_index] = words[word_index] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane_index] |= words[word_index + 1] << (_WORD_BITS - shift)
    return (lanes & ((1 << width) - 1)).T.reshape(len(packed), BLOCK_SIZE)


def _group_blocks_by_width(
    index: np.ndarray,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return a (width, block indices, word indices) tuple for each nonzero bit width."""
    groups = []
    for width in set(index["width"].tolist()) - {0}:
        block_indices = np.flatnonzero(index["width"] == width)
        groups.append(
            (
                width,
                block_indices,
                index["word"][block_indices, None] + np.arange(width * _WORDS_PER_BIT),
            )
        )
    return groups


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode fewer than 2**32 values so that at least `percentile` percent of each block needs no exception."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    percentile_deltas = np.sort(blocks, axis=1)[
        :, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1
    ]
    widths = np.frexp(percentile_deltas)[1].astype(np.uint32)

    high_bits = blocks >> widths[:, None]
    exception_indices = np.flatnonzero(high_bits)
    exceptions = high_bits.ravel()[exception_indices]
    exception_dtype = np.min_scalar_type(exceptions.max(initial=0)).newbyteorder("<")

    index = np.zeros(len(blocks) + 1, _INDEX_ENTRY_DTYPE)
    index["word"] = lengths_to_offsets(widths * _WORDS_PER_BIT)
    index["exception"] = np.searchsorted(
        exception_indices, np.arange(len(index)) * BLOCK_SIZE
    )
    index["minimum"][:-1], index["width"][:-1] = minimums, widths
    words = np.empty(index["word"][-1], "<u4")
    for width, block_indices, word_indices in _group_blocks_by_width(index):
        words[word_indices] = _pack_bits(blocks[block_indices], width)
    sections = (
        index,
        words,
        (exception_indices % BLOCK_SIZE).astype(np.uint8),
        exceptions.astype(exception_dtype),
    )
    header = struct.pack(_HEADER_FORMAT, MAGIC, exception_dtype.itemsize, len(values))
    return header + b"".join(section.tobytes() for section in sections)


def decode(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in [`start`, `stop`), using the index to unpack only the blocks that contain them."""
    magic, exception_bytes, count = struct.unpack_from(_HEADER_FORMAT, encoded)
    if magic != MAGIC:
        raise ValueError("These bytes are not frame-of-reference blocks")
    index = np.frombuffer(
        encoded,
        _INDEX_ENTRY_DTYPE,
        -(-count // BLOCK_SIZE) + 1,
        struct.calcsize(_HEADER_FORMAT),
    )
    body = memoryview(encoded)[struct.calcsize(_HEADER_FORMAT) + index.nbytes :]
    sentinel = index[-1]
    words = np.frombuffer(body, "<u4", sentinel["word"])
    positions = np.frombuffer(body, np.uint8, sentinel["exception"], words.nbytes)
    exceptions = np.frombuffer(
        body,
        f"<u{exception_bytes}",
        sentinel["exception"],
        words.nbytes + positions.nbytes,
    )

    start, stop, _ = slice(start, stop).indices(count)
    first_block = start // BLOCK_SIZE
    entries = index[first_block : max(first_block, -(-stop // BLOCK_SIZE)) + 1]
    blocks = np.zeros((len(entries) - 1, BLOCK_SIZE), np.uint32)
    for width, block_indices, word_indices in _group_blocks_by_width(entries[:-1]):
        blocks[block_indices] = _unpack_bits(words[word_indices], width)
    patch_blocks = owners(entries["exception"].astype(np.int64))
    patch_slice = slice(*entries["exception"][[0, -1]])
    blocks[patch_blocks, positions[patch_slice]] |= (
        exceptions[patch_slice].astype(np.uint32) << entries["width"][patch_blocks]
    )
    blocks += entries["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(stop - start, 0)]
