"""Predefined queries, each applying one operator to the `documents` table of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.corpus import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    load_corpus_tokenizer,
    in_fold,
    read_corpus_table,
)
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_models import (
    count_words,
    score_documents,
    build_unigram_model,
)
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.ppm import count_contexts, build_ppm_model
from tallyhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tallyhouse.llm.quality_rules import BASE_RULES, apply_quality_rules
from tallyhouse.llm.repeated_passages import find_repeated_passages
from tallyhouse.llm.sketches import SimilarityConfig
from tallyhouse.llm.texts import select_id_and_text
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.scratch import new_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with 50-byte substrings of earlier documents, and hash the remaining bytes."""
    passages = find_repeated_passages(
        _read_documents(spark, data_dir), length=50
    ).select(
        "doc_id",
        *alias_columns(
            kept="coalesce(kept_bytes, X'')",
            n_removed="aggregate(spans, 0L, (total, span) -> total + span.end - span.start)",
            n_spans="bigint(size(spans))",
        ),
    )
    size, digest = alias_columns(
        n_bytes="octet_length(kept) + n_removed", kept_sha256="sha2(kept, 256)"
    )
    return passages.select("doc_id", size, "n_removed", "n_spans", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard similarity threshold."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in a scratch directory, then read them back as one row per document."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        load_corpus_tokenizer(spark),
        output_path,
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_path, with_ids=False)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lowercased text's log probability under PPM and a unigram baseline, with one fifth held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    train_docs = docs.filter(~held_out)
    models = build_unigram_model(count_words(train_docs)), build_ppm_model(
        count_contexts(train_docs, lower_case=True), lower_case=True
    )
    scores = score_documents(docs, *models)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens and flag those over 2,048 tokens, using a new scratch cache."""
    cache_path = new_scratch_path(spark, "token-counts")
    return count_tokens(
        _read_documents(spark, data_dir),
        load_corpus_tokenizer(spark),
        cache_path,
        limit=2048,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the placement of each piece."""
    docs = _read_documents(spark, data_dir)
    tokenizer = load_corpus_tokenizer(spark)
    return pack_documents(
        docs, tokenizer, SEQUENCE_LENGTH, EOS_TOKEN_ID, with_ids=False
    ).placements


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and the prose rules it violates."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    )
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *alias_columns(
            base_failed=base_failed,
            kept="kept",
            failed_rules="array_join(failed_rules, ',')",
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from benchmark items, and hash the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_columns = alias_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one fifth of the corpus held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(
        docs.filter(~held_out), read_corpus_table(spark, data_dir, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained with one third of the corpus held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    network = fit_quality_classifier(
        docs.filter(~held_out), read_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
