"""Load public tokenizer files once and apply them to batches of texts on the executors."""

import hashlib
import json
import os
import string
import zlib
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tallyhouse.llm.texts import Texts, build_byte_class

# Pre-tokenization regex of word-level BPE files. No match contains whitespace, or punctuation after a letter or digit.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
]
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SENTENCE_MARKS = ".,;:!?"

# Entry count and word length limits for each worker's token ID cache. A full cache takes about 80 MB.
REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class TokenIds:
    """Concatenated token IDs of multiple documents, with offsets marking the document boundaries."""

    values: np.ndarray
    offsets: np.ndarray

    def ended_with(self, end_id: int) -> "TokenIds":
        """Return a copy with `end_id` appended to each document."""
        return TokenIds(
            np.insert(self.values, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )

    def checksums(self) -> list[int]:
        """Return the CRC-32 of each document's token IDs, encoded as little-endian unsigned 32-bit integers."""
        values = self.values.astype("<u4", copy=False)
        return [
            zlib.crc32(values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]


def _supports_word_level_encoding(definition: dict) -> bool:
    """Return whether encoding words and trailing punctuation separately is guaranteed to match whole-text encoding."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    return (
        any(
            get_steps("pre_tokenizer", "pretokenizers")[:1] == [splitter]
            for splitter in _WORD_SPLITTERS
        )
        and all(
            step["type"] == "ByteLevel"
            for step in get_steps("pre_tokenizer", "pretokenizers")[1:]
        )
        and all(
            step in _WORD_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and not definition["model"].get("dropout")
        and all(
            set(token["content"]).isdisjoint(string.whitespace + _SENTENCE_MARKS)
            for token in definition["added_tokens"]
        )
    )


def _load_encoder(suffix: str, definition: bytes) -> Callable[[list[str]], list[bytes]]:
    """Return a function that encodes strings as packed token IDs, without special tokens, truncation or padding."""
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: [
            array("I", ids).tobytes() for ids in processor.encode(texts, num_threads=1)
        ]
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        array("I", encoding.ids).tobytes()
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class Tokenizer:
    """A tokenizer loaded from a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

    The file is read on the driver and broadcast, so executors need no local copy. `version` is a hash of the
    file and its library version. `by_word` is true if words are encoded independently of each other; each
    worker then caches token IDs per word, which gives the same IDs several times faster.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._suffix = Path(path).suffix
        definition = Path(path).read_bytes()
        libraries = {".json": tokenizers, ".model": sentencepiece}
        if self._suffix not in libraries:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        self.version = hashlib.sha256(
            definition + libraries[self._suffix].__version__.encode()
        ).hexdigest()
        self.by_word = self._suffix == ".json" and _supports_word_level_encoding(
            json.loads(definition)
        )
        # Workers reuse broadcast values across tasks, so anything `encode` caches here is reused too.
        self._state = spark.sparkContext.broadcast(
            {"definition": definition, "words": {}}
        )

    def encode(self, texts: Texts) -> TokenIds:
        """Return the token IDs of each text, without truncation."""
        if not self.by_word:
            packed = Texts.from_arrow(
                pa.array(self._encode_strings(list(texts)), pa.large_binary())
            )
            return TokenIds(np.frombuffer(packed.data, np.uint32), packed.offsets // 4)
        is_alnum, is_punct = (
            texts.holds(build_byte_class(chars))
            for chars in (string.ascii_letters + string.digits, _SENTENCE_MARKS)
        )
        words = texts.words(breaks=np.flatnonzero(is_alnum[:-1] & is_punct[1:]) + 1)
        dict_encoded = words.to_arrow().dictionary_encode()
        ids_per_word = self._encode_words(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed = Texts.from_arrow(
            pa.array(ids_per_word, pa.large_binary()).take(dict_encoded.indices)
        )
        return TokenIds(
            np.frombuffer(packed.data, np.uint32), packed.offsets[words.offsets] // 4
        )

    def _encode_strings(self, strings: list[bytes]) -> list[bytes]:
        state = self._state.value
        if "library" not in state:
            state["library"] = _load_encoder(self._suffix, state["definition"])
        return state["library"]([raw.decode(errors="replace") for raw in strings])

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        state = self._state.value
        if len(state["words"]) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            state["words"] = dict(
                islice(state["words"].items(), REMEMBERED_WORDS * 2 // 3)
            )
        cache = state["words"]
        packed = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode_strings([words[index] for index in cache_misses]),
            strict=True,
        ):
            packed[index] = ids
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                cache[words[index]] = ids
        return packed
