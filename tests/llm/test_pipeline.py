"""Test that each pipeline stage handles its injected test cases and leaves other documents unchanged."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import frame, generate_text, replace_random_words, split
from tests.llm.test_packing import count_valid_bins

CLEAN_DOC_IDS = range(100)
JUNK_DOC_IDS = range(100, 140)
COPY, NEAR_COPY, QUOTING, ONLY_A_QUOTE, LEAKING = range(140, 145)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(11)
    by_id = {doc_id: generate_text(rng, 250) for doc_id in (*CLEAN_DOC_IDS, LEAKING)}
    by_id |= {
        doc_id: "### ".join(split(generate_text(rng, 80))).upper()
        for doc_id in JUNK_DOC_IDS
    }
    by_id |= {
        COPY: by_id[1],
        NEAR_COPY: replace_random_words(rng, by_id[2], 2),
        ONLY_A_QUOTE: by_id[4][:500],
    }
    return by_id | {
        QUOTING: f"{generate_text(rng, 100)} «{by_id[3][:600]}» {generate_text(rng, 100)}"
    }


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("pipeline")
    docs = frame(spark, texts.items())
    docs.select("*", F.length("text").cast("bigint").alias("n_chars")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    docs.select(
        "doc_id", (~F.col("doc_id").isin(*JUNK_DOC_IDS)).cast("int").alias("quality")
    ).write.parquet(f"{data_dir}/labels.parquet")
    frame(spark, [(1, texts[LEAKING][300:600])]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_packed_token_ids_match_clean_documents(spark, corpus, texts, library_ids):
    placements = corpus_pipeline.run(spark, corpus).collect()
    expected = {doc_id: texts[doc_id] for doc_id in CLEAN_DOC_IDS} | {
        QUOTING: texts[QUOTING].replace(texts[3][:600], "")
    }
    assert len(placements) == len(expected)
    assert {row.doc_id: row.ids for row in placements} == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }
    count_valid_bins(
        [(row.sequence_id, row.offset, row.length) for row in placements], 4096
    )


def test_passage_removal_updates_n_chars(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    remaining_rows = corpus_pipeline.cut_repeated_passages(
        spark, docs, corpus
    ).collect()
    assert all(row.n_chars == len(row.text) > 0 for row in remaining_rows)
    assert {row.doc_id for row in remaining_rows}.isdisjoint({COPY, ONLY_A_QUOTE})


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_preserves_schema_and_passthrough_columns(spark, corpus, odd_docs, stage):
    docs = odd_docs.withColumn("n_chars", F.lit(None).cast("int"))
    result_df = stage(spark, docs, corpus)
    assert result_df.dtypes == docs.dtypes
    passthrough_values = [
        df.drop("doc_id", "text", "n_chars").distinct().collect()
        for df in (result_df, docs)
    ]
    assert passthrough_values[0] == passthrough_values[1]


@pytest.mark.usefixtures("tokenizer_folder")
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, no_docs, stage):
    assert stage(spark, no_docs, corpus).collect() == []
