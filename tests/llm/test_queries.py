"""Test the built-in queries on the sample corpus against plain SQL, brute-force references and held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.plain_sql import get_plain_sql
from tests.llm.support import checksum, lower
from tests.llm.test_language_models import build_reference_ppm, build_reference_unigram
from tests.llm.test_packing import count_valid_bins
from tests.llm.test_repeated_passages import brute_force_repeated_spans
from tests.support.compare import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(sample) -> list[tuple]:
    return sorted(
        to_tuples(
            pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.fixture(scope="module")
def odd_corpus(odd_rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    items = [
        (item_id, (text or "")[40:200])
        for item_id, (_, text) in enumerate(odd_rows[:25])
    ]
    items += [(None, "one"), (3, None)]
    for name, id_column, records in (
        ("documents", "doc_id", odd_rows),
        ("benchmark", "item_id", items),
    ):
        pq.write_table(
            pa.table(list(zip(*records, strict=True)), [id_column, "text"]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def expected_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.quality_rules, queries.benchmark_contamination],
)
def test_query_matches_plain_sql(request, spark, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(get_plain_sql(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert [(col.name, col.type) for col in actual.schema] == [
        (col.name, col.type) for col in expected.schema
    ]
    assert_same_rows(actual, expected)


def test_repeated_passages(spark, sample, rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(span_bounds) // 2,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, span_bounds, kept_bytes) in zip(
            rows, brute_force_repeated_spans(rows), strict=True
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample), expected)


def test_language_model_scores(spark, sample, rows):
    train_texts = [
        lower(text) for doc_id, text in rows if expected_fold(doc_id, 5) != 1
    ]
    unigram = build_reference_unigram(train_texts)
    ppm = build_reference_ppm(train_texts, 4)
    expected = [
        (doc_id, expected_fold(doc_id, 5) == 1, *unigram(text), ppm(lower(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.language_model_scores(spark, sample).drop("code_bits", "bits_per_byte"),
        expected,
    )


def test_token_queries(spark, sample, rows, library_ids):
    token_ids = {doc_id: [*library_ids(text), 1] for doc_id, text in rows}
    offsets = dict(
        zip(
            token_ids, accumulate(map(len, token_ids.values()), initial=0), strict=False
        )
    )
    expected_stream = [
        (doc_id, offsets[doc_id], len(ids), checksum(ids))
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.token_stream(spark, sample), expected_stream)

    expected_counts = [
        (
            doc_id,
            len(text.encode()),
            len(token_ids[doc_id]) - 1,
            len(token_ids[doc_id]) > 2049,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, sample).drop("was_cached"), expected_counts
    )

    packed_df = queries.packed_sequences(spark, sample)
    chunk_starts = [
        (doc_id, start)
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids), 4096)
    ]
    expected_chunks = [
        (doc_id, start, checksum(token_ids[doc_id][start : start + 4096]))
        for doc_id, start in chunk_starts
    ]
    assert_same_rows(packed_df.select("doc_id", "start", "ids_crc32"), expected_chunks)
    num_sequences = count_valid_bins(
        packed_df.select("sequence_id", "offset", "length").collect(), 4096
    )
    assert num_sequences < sum(map(len, token_ids.values())) / 4096 + 2


@pytest.mark.parametrize(
    ("query", "column", "fold", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", (5, 0), 0.95),
        (queries.quality_scores, "quality", (3, 1), 0.97),
    ],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, data_root, tmp_path, query, column, fold, least_accuracy
):
    data_dir = data_root / "sf0.01"
    labels = dict(
        to_tuples(
            pq.read_table(data_dir / "labels.parquet", columns=["doc_id", column])
        )
    )
    held_out_ids = {
        doc_id for doc_id in labels if expected_fold(doc_id, fold[0]) == fold[1]
    }
    scores = query(spark, str(data_dir)).collect()
    assert {row.doc_id for row in scores if row.held_out} & set(labels) == held_out_ids
    num_correct = sum(
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.doc_id in held_out_ids
    )
    assert num_correct >= least_accuracy * len(held_out_ids)

    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), column: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(data_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), scores)
