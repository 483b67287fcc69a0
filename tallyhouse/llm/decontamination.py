"""Detect passages from benchmark questions and answers in documents using an Aho-Corasick automaton.

Texts are normalised by lowercasing A-Z and splitting into words on non-alphanumeric ASCII characters. Each word
is then encoded as its id in the benchmark vocabulary, using three symbols. The first symbol comes from a separate
range, so matches always align with word boundaries. A match position therefore gives a word index, which maps
back to byte offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import to_list_array, merge_spans, lengths_to_offsets
from tallyhouse.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    unique_column_name,
    with_text_columns,
)
from tallyhouse.scratch import materialize

_SYMBOLS_PER_WORD = 3
_SYMBOL_BITS = 7

_PASSAGES_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)

# Sorts the passages and merges those that overlap or are adjacent.
_MERGE_PASSAGES_SQL = f"""
    aggregate(array_sort(passages), cast(array() AS {_PASSAGES_TYPE}), (merged, next) ->
        CASE WHEN next.first_word <= try_element_at(merged, -1).end_word
        THEN array_append(slice(merged, 1, size(merged) - 1), named_struct(
            'first_word', element_at(merged, -1).first_word,
            'end_word', greatest(element_at(merged, -1).end_word, next.end_word),
            'start', element_at(merged, -1).start,
            'end', greatest(element_at(merged, -1).end, next.end)))
        ELSE array_append(merged, next) END)
"""


def _encode_for_automaton(words: Words, vocabulary: pa.Array) -> list[str]:
    """Encode each text in the automaton's alphabet. Out-of-vocabulary words get id 0, which is in no window."""
    word_ids = pc.index_in(words.to_arrow(), vocabulary).fill_null(-1).to_numpy() + 1
    symbols = [
        (word_ids >> _SYMBOL_BITS * position) % (1 << _SYMBOL_BITS)
        for position in range(_SYMBOLS_PER_WORD)
    ]
    symbols[0] += 1 << _SYMBOL_BITS
    encoded = np.column_stack(symbols).astype(np.uint8).tobytes().decode("latin-1")
    return [
        encoded[start:end]
        for start, end in pairwise((words.offsets * _SYMBOLS_PER_WORD).tolist())
    ]


def _build_automaton(items: pa.Table, window_words: int) -> dict:
    """Return the `automaton` over all windows, its `vocabulary`, and the `lengths` and `items` per window id."""
    words = Texts.from_arrow(items["text"]).lower().words(ALPHANUMERIC)
    vocabulary = words.to_arrow().unique()
    if len(vocabulary) >= 1 << _SYMBOL_BITS * _SYMBOLS_PER_WORD:
        raise ValueError(
            "The benchmark has too many different words for one automaton; lower automaton_bytes"
        )
    items_by_window = defaultdict(set)
    for item_id, encoded in zip(
        items["item_id"].to_pylist(),
        _encode_for_automaton(words, vocabulary),
        strict=True,
    ):
        if window_size := min(len(encoded), window_words * _SYMBOLS_PER_WORD):
            for start in range(0, len(encoded) - window_size + 1, _SYMBOLS_PER_WORD):
                items_by_window[encoded[start : start + window_size]].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, window in enumerate(items_by_window):
        automaton.add_word(window, window_id)
    automaton.make_automaton()
    return {
        "automaton": automaton if items_by_window else None,
        "vocabulary": vocabulary,
        "lengths": np.array(
            [len(window) // _SYMBOLS_PER_WORD for window in items_by_window], np.int64
        ),
        "items": [item_ids - {None} for item_ids in items_by_window.values()],
    }


def _scan(texts: Texts, index: dict) -> dict:
    words = texts.lower().words(ALPHANUMERIC)
    automaton = index["automaton"]
    matches = [
        list(automaton.iter(encoded)) if automaton else []
        for encoded in _encode_for_automaton(words, index["vocabulary"])
    ]
    last_symbols, window_ids = (
        np.array([match for hits in matches for match in hits], np.int64)
        .reshape(-1, 2)
        .T
    )
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, matches)))
    end_words = words.offsets[text_indices] + last_symbols // _SYMBOLS_PER_WORD + 1
    first_words = end_words - index["lengths"][window_ids]
    order = np.argsort(first_words, kind="stable")
    first_words, end_words, text_indices = merge_spans(
        first_words[order], end_words[order], text_indices[order]
    )
    passages = {
        "first_word": first_words - words.offsets[text_indices],
        "end_word": end_words - words.offsets[text_indices],
        "start": words.starts[first_words] - texts.offsets[text_indices],
        "end": words.ends[end_words - 1] - texts.offsets[text_indices],
    }
    passage_offsets = lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    )
    return {
        "n_words": np.diff(words.offsets),
        "new_passages": to_list_array(
            pa.record_batch(passages).to_struct_array(), passage_offsets
        ),
        "new_items": [
            list(set().union(*(index["items"][i] for i in {i for _, i in hits})))
            for hits in matches
        ],
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 500_000,
) -> DataFrame:
    """Annotate each document with its overlap with the `text_columns` of the benchmark items.

    A window is `window_words` consecutive words of an item's text, or the whole text if it is shorter. The added
    columns are `n_words`, `n_hit` (words covered by a matched window), `item_ids` (sorted string ids of the matched
    items), `passages` (merged matches as end-exclusive word and UTF-8 byte ranges in the original text) and
    `contaminated` (true if there is a match and at least `min_percent` percent of the words are covered).

    Documents are scanned once, without a shuffle. The automaton needs about 300 bytes per byte of benchmark text,
    so each broadcast covers only about `automaton_bytes` of text. A larger benchmark is split into shards, and
    each additional shard costs another scan.

    Null document or item text is treated as empty. Items with the same id count as one; items with a null id still
    match but are omitted from `item_ids`. Each row is evaluated independently on its full text, so duplicates get
    the same result and empty input gives empty output. Other columns pass through unless they share a name with
    an added column, in which case they are overwritten.
    """
    item_texts = F.explode(
        F.array(*(F.col(name).cast("string") for name in text_columns))
    )
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), item_texts.alias("text")
    )
    benchmark_bytes = (
        items.agg(F.expr("sum(octet_length(concat_ws(' ', item_id, text)))")).first()[0]
        or 1
    )
    num_shards = math.ceil(benchmark_bytes / automaton_bytes)

    empty_columns = alias_columns(
        passages=f"cast(array() AS {_PASSAGES_TYPE})",
        item_ids="cast(array() AS array<string>)",
    )
    scanned = docs.select(F.struct("*").alias("row"), "text", *empty_columns)
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).distinct()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(shard_items.toArrow(), window_words)
        )
        scanned = with_text_columns(
            materialize(scanned) if shard else scanned,
            lambda texts, index=index: _scan(texts, index.value),
            f"n_words bigint, new_passages {_PASSAGES_TYPE}, new_items array<string>",
        )
        merged_columns = alias_columns(
            passages="concat(passages, new_passages)",
            item_ids="array_union(item_ids, new_items)",
        )
        scanned = scanned.select("row", "text", "n_words", *merged_columns)
    if num_shards > 1:
        scanned = scanned.withColumn("passages", F.expr(_MERGE_PASSAGES_SQL))

    n_hit = F.expr(
        "aggregate(passages, 0L, (total, passage) -> total + passage.end_word - passage.first_word)"
    )
    results = {
        "n_words": F.col("n_words"),
        "n_hit": n_hit,
        "item_ids": F.array_sort("item_ids"),
        "passages": F.col("passages"),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
    }
    temp_column = unique_column_name(docs, "found")
    annotated = scanned.select(
        "row.*", F.struct(*alias_columns(**results)).alias(temp_column)
    )
    return annotated.withColumns(
        {name: F.col(temp_column)[name] for name in results}
    ).drop(temp_column)
