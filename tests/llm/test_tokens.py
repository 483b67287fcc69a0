"""Tests for token IDs, token counts and token files, using the tokenizer libraries as the reference."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import pfor
from tallyhouse.llm import tokenizer as tokenizer_module
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_counts import TokenCountCache, count_tokens
from tallyhouse.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tallyhouse.llm.tokenizer import Tokenizer
from tests.llm.support import checksum, frame
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"aZ09.,!?:;'<|> \t\n\x0b\x1c\x85\xa0́̌JΣİß文😀",
    "'s",
    "'re",
    "<|endoftext|>",
    "<|startoftext|>",
]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids, texts):
    assert tokenizer.by_word
    ids = tokenizer.encode(Texts.from_arrow(pa.array(texts, pa.string())))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids.values, ids.offsets)[1:-1]
    ] == list(map(library_ids, texts))


def test_word_cache_size_is_bounded(spark, tokenizer_folder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "REMEMBERED_WORDS", 30)
    word_tokenizer = Tokenizer(spark, str(tokenizer_folder / "word_bpe_49k.json"))
    for start in range(0, 400, 10):
        text = " ".join(f"word{i}" for i in range(start, start + 20))
        assert word_tokenizer.encode(
            Texts.from_arrow(pa.array([text]))
        ).values.tolist() == library_ids(text)
        assert len(word_tokenizer._state.value["words"]) <= 50


def test_token_counts_match_reference_tokenizer(
    odd_docs, odd_rows, tokenizer, library_ids, tmp_path
):
    counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in odd_rows
    ]
    limit = counts[0][2]
    expected = [(*row, row[2] > limit, False) for row in counts]
    assert_same_rows(count_tokens(odd_docs, tokenizer, str(tmp_path), limit), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    any_size, tokenizer, tmp_path
):
    cache = TokenCountCache(any_size, str(tmp_path), tokenizer)
    count_tokens(
        frame(any_size, [(1, "a cat"), (2, " a\n\ncat "), (3, "a cat"), (4, None)]),
        tokenizer,
        str(tmp_path),
    )
    assert cache.read().count() == 2
    second_run_df = count_tokens(
        frame(any_size, [(5, "a\tcat"), (6, ""), (7, "a big dog")]),
        tokenizer,
        str(tmp_path),
    )
    assert_same_rows(
        second_run_df.select("doc_id", "n_tokens", "was_cached"),
        [(5, 2, True), (6, 0, True), (7, 3, False)],
    )
    assert cache.read().count() == 3


def test_uses_cached_count_even_with_duplicate_entries(spark, tokenizer, tmp_path):
    docs_df = frame(spark, [(1, "a cat")])
    count_tokens(docs_df, tokenizer, str(tmp_path / "true"))
    fake_counts_df = (
        TokenCountCache(spark, str(tmp_path / "true"), tokenizer)
        .read()
        .selectExpr("content_digest", "99L AS n_tokens")
    )
    TokenCountCache(spark, str(tmp_path / "false"), tokenizer).append(
        fake_counts_df.union(fake_counts_df)
    )
    assert_same_rows(
        count_tokens(docs_df, tokenizer, str(tmp_path / "false")).select("n_tokens"),
        [(99,)],
    )


def test_count_cache_is_isolated_per_tokenizer(
    spark, odd_docs, odd_rows, tokenizer_folder, tmp_path
):
    byte_bpe_path, sentencepiece_path = (
        str(tokenizer_folder / name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(byte_bpe_path)
    encoders = {
        byte_bpe_path: lambda text: reference_tokenizer.encode(
            text, add_special_tokens=False
        ),
        sentencepiece_path: sentencepiece.SentencePieceProcessor(
            model_file=sentencepiece_path
        ).encode,
    }
    for path, encode in encoders.items():
        counts_df = count_tokens(odd_docs, Tokenizer(spark, path), str(tmp_path)).drop(
            "n_bytes", "over_limit"
        )
        assert_same_rows(
            counts_df,
            [(doc_id, len(encode(text or "")), False) for doc_id, text in odd_rows],
        )


@settings(max_examples=150)
@given(
    st.integers(0, 1500),
    st.integers(0, 32),
    st.integers(1, 30),
    st.floats(1, 100),
    st.slices(1500),
)
def test_pfor_round_trips_full_arrays_and_slices(count, bits, skew, percentile, bounds):
    values = (np.random.default_rng(count).random(count) ** skew * 2**bits).astype(
        np.uint32
    )
    encoded = pfor.encode(values, percentile)
    assert pfor.decode(encoded).tolist() == values.tolist()
    assert (
        pfor.decode(encoded, bounds.start, bounds.stop).tolist()
        == values[bounds.start : bounds.stop].tolist()
    )


def test_pfor_outliers_do_not_increase_block_bit_width():
    values = np.arange(25_600, dtype=np.uint32) % 8 + 1_000_000
    values[::50] = 2**32 - 1
    assert len(pfor.encode(values)) < len(values) * 4.5 / 8
    assert len(pfor.encode(values, percentile=100)) > len(values) * 4
    assert pfor.decode(pfor.encode(values)).tolist() == values.tolist()


def test_pfor_decode_rejects_invalid_format():
    with pytest.raises(ValueError, match="not frame-of-reference"):
        pfor.decode(bytes(64))


def test_token_files_round_trip_all_ids_in_order(
    any_size, odd_rows, tokenizer, library_ids, tmp_path
):
    write_token_files(frame(any_size, odd_rows), tokenizer, str(tmp_path), end_id=1)
    stored = read_token_files(any_size, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, [*library_ids(text), 1]) for doc_id, text in odd_rows]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in odd_rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    assert all(
        (row.n_tokens, row.ids_crc32) == (len(row.ids), checksum(row.ids))
        for row in stored
    )

    stream = [token for row in stored for token in row.ids]
    range_rows = (
        read_token_range(any_size, str(tmp_path), 300, len(stream) - 700)
        .orderBy("start")
        .collect()
    )
    assert [token for row in range_rows for token in row.ids] == stream[300:-700]


def test_write_token_files_ignores_extra_columns(
    spark, odd_docs, odd_rows, tokenizer, tmp_path
):
    write_token_files(odd_docs, tokenizer, str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path), with_ids=False).count() == len(
        odd_rows
    )


def test_empty_input_produces_empty_output(spark, no_docs, tokenizer, tmp_path):
    assert count_tokens(no_docs, tokenizer, str(tmp_path / "cache")).count() == 0
    write_token_files(no_docs, tokenizer, str(tmp_path / "files"), end_id=1)
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
