"""Lexicons of toxic terms, either hand-curated or mined from labelled documents.

A term is a word unigram, bigram or trigram, or a stem that matches any word with that prefix. Text is tokenized by
lowercasing A-Z and splitting on non-alphanumeric ASCII characters. Terms are stored as 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import distinct, mix64, owners
from tallyhouse.llm.texts import ALPHANUMERIC, Texts, Words, map_text_batches

STEM_LENGTHS = (4, 5, 6, 8)
TERM_KINDS = (
    "words",
    "word_pairs",
    "word_triples",
    *(f"stems_of_{size}" for size in STEM_LENGTHS),
)

# Common abusive English phrases, grouped by category.
SEED_PHRASES = {
    "name_calling": "idiot, idiots, moron, morons, imbecile, cretin, loser, losers, clown, fool, jerk, halfwit, dimwit",
    "belittling": "stupid, dumb, pathetic, worthless, useless, brainless, disgusting, repulsive, vile, despicable",
    "dehumanising": "scum, scumbag, trash, filth, vermin, parasite, parasites, subhuman, lowlife, degenerate",
    "profanity": "fuck, fucking, shit, bullshit, asshole, bastard, bitch, dickhead, prick, wanker",
    "threats": "kill you, hurt you, kill yourself, go die, drop dead, you will die, watch your back",
    "hostility": "shut up, hate you, you suck, screw you, go to hell, nobody likes you, waste of space",
}

# Minimum log-likelihood ratio for a mined term to qualify for each confidence grade.
GRADE_THRESHOLDS = {"sure": 14.0, "likely": 7.0}

# Minimum ratio of a mined term's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 40

# Cap per-document counts so that a single document cannot make a term look frequent.
_MAX_COUNT_PER_TEXT = 3

_FILTER_BITS = 22


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of `TERM_KINDS`, yield the hash of the term starting at each word and a validity mask."""
    remaining_words = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.starts)
    )
    ngram_hashes = word_hashes = words.hashes()
    for size in (1, 2, 3):
        yield ngram_hashes.view(np.int64), remaining_words >= size
        ngram_hashes = mix64(ngram_hashes) + np.roll(word_hashes, -size)
    prefixes = words.prefixes(8)
    lengths = words.ends - words.starts
    for size in STEM_LENGTHS:
        yield mix64(prefixes << 8 * (8 - size)).view(np.int64), lengths >= size


def _find_occurrences(
    words: Words, search_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and text index of each occurrence of the `search_terms`, which must be unique."""
    term_lookup = pd.Index(search_terms)
    word_to_text = owners(words.offsets)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[search_terms & (len(prefilter) - 1)] = True
    term_indices, text_indices = [], []
    for terms, is_valid in _hash_terms(words):
        candidates = np.flatnonzero(is_valid & prefilter[terms & (len(prefilter) - 1)])
        match_indices = term_lookup.get_indexer(terms[candidates])
        term_indices.append(match_indices[match_indices >= 0])
        text_indices.append(word_to_text[candidates[match_indices >= 0]])
    return np.concatenate(term_indices), np.concatenate(text_indices)


def _count_capped_occurrences(
    term_indices: np.ndarray, text_indices: np.ndarray, num_terms: int
) -> np.ndarray:
    pairs, counts = np.unique(
        text_indices * num_terms + term_indices, return_counts=True
    )
    return np.bincount(
        pairs % max(num_terms, 1), np.minimum(counts, _MAX_COUNT_PER_TEXT), num_terms
    ).astype(np.int64)


def split_words(texts: Texts) -> Words:
    """Split texts into lowercased words for term matching."""
    return texts.lower().words(ALPHANUMERIC)


def build_phrase_lexicon(phrases: Iterable[str]) -> np.ndarray:
    """Return the term hash of each phrase. Phrases must have one to three words."""
    words = split_words(Texts.from_arrow(pa.array(list(phrases), pa.string())))
    word_counts = np.diff(words.offsets)
    if not np.isin(word_counts, (1, 2, 3)).all():
        raise ValueError("A phrase must have one to three words")
    return np.array([terms for terms, _ in _hash_terms(words)])[
        word_counts - 1, words.offsets[:-1]
    ]


def build_seed_lexicons() -> dict[str, np.ndarray]:
    """Build one lexicon per category in `SEED_PHRASES`."""
    return {
        name: build_phrase_lexicon(phrases.split(", "))
        for name, phrases in SEED_PHRASES.items()
    }


def count_lexicon_hits(words: Words, lexicons: Mapping[str, np.ndarray]) -> np.ndarray:
    """Count term occurrences, returning a matrix with one row per text and one column per lexicon."""
    all_terms = np.unique(np.concatenate(list(lexicons.values())))
    term_indices, text_indices = _find_occurrences(words, all_terms)
    hits_by_lexicon = (
        text_indices[np.isin(all_terms, terms)[term_indices]]
        for terms in lexicons.values()
    )
    return np.column_stack(
        [
            np.bincount(hits, minlength=len(words.offsets) - 1)
            for hits in hits_by_lexicon
        ]
    )


def _find_frequent_terms(docs: DataFrame, max_terms: int) -> pa.Table:
    """Return the `term`, `kind` and `count` of the most frequent terms. Each occurs in more than one document."""

    def count_batch(texts: Texts, _: pa.RecordBatch) -> dict:
        words, parts = split_words(texts), []
        for kind, (terms, is_valid) in enumerate(_hash_terms(words)):
            unique_terms, term_indices = distinct(terms[is_valid])
            counts = _count_capped_occurrences(
                term_indices, owners(words.offsets)[is_valid], len(unique_terms)
            )
            parts.append((unique_terms, np.full(len(unique_terms), kind), counts))
        return dict(
            zip(
                ("term", "kind", "count"),
                map(np.concatenate, zip(*parts, strict=True)),
                strict=True,
            )
        )

    partial_counts = map_text_batches(
        docs.select("text"), count_batch, "term bigint, kind int, count bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        *alias_columns(kind="min(kind)", count="sum(count)")
    )
    return (
        totals.where(F.col("count") > _MAX_COUNT_PER_TEXT)
        .orderBy(F.desc("count"), "term")
        .limit(max_terms)
        .toArrow()
    )


def mine_lexicons(sample: DataFrame, max_terms: int = 200_000) -> dict[str, np.ndarray]:
    """Mine terms associated with `label` 1 from a bounded sample, returning one lexicon per grade and term kind.

    The candidates are the `max_terms` most frequent terms in documents with label 1. The sample is read three times.
    """
    candidates = _find_frequent_terms(sample.where("label = 1"), max_terms)
    terms, kinds, toxic_counts = (
        candidates[name].to_numpy() for name in ("term", "kind", "count")
    )

    def count_batch(texts: Texts, _: pa.RecordBatch) -> dict:
        counts = _count_capped_occurrences(
            *_find_occurrences(split_words(texts), terms), len(terms)
        )
        return {"place": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_text_batches(
        sample.where("label = 0").select("text"),
        count_batch,
        "place bigint, count bigint",
    )
    totals = (
        partial_counts.groupBy("place")
        .agg(*alias_columns(count="sum(count)"))
        .toArrow()
    )
    clean_counts = np.bincount(
        totals["place"].to_numpy(), totals["count"].to_numpy(), len(terms)
    )
    bytes_by_label = dict(
        sample.groupBy("label")
        .agg(F.expr("sum(coalesce(octet_length(text), 0))"))
        .collect()
    )
    toxic_fraction = (bytes_by_label.get(1, 0) + 1) / (sum(bytes_by_label.values()) + 2)

    def compute_llr(observed: np.ndarray, fraction: float) -> np.ndarray:
        return observed * np.log(
            np.maximum(observed, 1) / (fraction * (toxic_counts + clean_counts))
        )

    has_min_lift = toxic_counts / toxic_fraction >= MIN_LIFT * clean_counts / (
        1 - toxic_fraction
    )
    llr = np.where(
        has_min_lift,
        compute_llr(toxic_counts, toxic_fraction)
        + compute_llr(clean_counts, 1 - toxic_fraction),
        0,
    )
    grades = np.select(
        [llr >= threshold for threshold in GRADE_THRESHOLDS.values()],
        list(GRADE_THRESHOLDS),
        "",
    )
    return {
        f"{grade}_{name}": terms[(grades == grade) & (kinds == kind)]
        for grade in GRADE_THRESHOLDS
        for kind, name in enumerate(TERM_KINDS)
    }
