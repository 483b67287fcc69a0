"""Tests that loads avoid shuffling full rows and use small input partitions."""

import re

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.layers.cleaned import build_cleaned
from tallyhouse.models import recommendations
from tallyhouse.operators import dedup, graph, joins
from tallyhouse.session import LOAD_SPLIT_BYTES, broadcast_capacity, get_load_session
from tallyhouse.sources.tables import read_staging
from tallyhouse.storage.warehouse import Warehouse
from tests.support import inputs
from tests.support.compare import assert_same_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# (query, layer) pairs in which the query performs a full load of the layer.
LOAD_CASES = [
    ("warehouse_full_refresh", "fact_sales"),
    ("warehouse_resume_after_stop", "fact_sales"),
    ("load_star_increment", "fact_sales"),
    ("build_fact_sales", "fact_sales"),
    ("backfill_prior_history", "fact_sales"),
    ("publish_business_reports", "fact_sales"),
    ("write_fact_layout", "fact_sales"),
    ("merge_incoming_lines", "cleaned_lines"),
    ("build_analytics", "cleaned_lines"),
    ("build_cleaned", "cleaned_lines"),
    ("restate_changed_months", "cleaned_lines"),
]


class PlanCaptured(Exception):
    """Raised to abort a query and pass the captured DataFrame to the test."""


@pytest.fixture
def few_lines(tmp_path) -> str:
    return inputs.write_tables(
        tmp_path / "tables", {"staging_lines": inputs.make_edge_case_lines()}
    )


@pytest.fixture
def frugal(spark):
    """Return a session in which every table exceeds the auto-broadcast join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.mark.parametrize(("query", "layer"), LOAD_CASES)
def test_layer_write_uses_small_input_partitions_without_shuffle(
    frugal, few_lines, monkeypatch, capsys, query, layer
):
    def capture_layer_write(warehouse, table, df, **options):
        if table == layer:
            raise PlanCaptured(df)
        return original_replace(warehouse, table, df, **options | {"verify": None})

    original_replace = Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", capture_layer_write)
    with pytest.raises(PlanCaptured) as exc_info:
        discover_queries()[query](frugal, few_lines)
    [captured_df] = exc_info.value.args
    captured_df.explain()
    assert not re.search(
        "Exchange rangepartitioning|SortMergeJoin", capsys.readouterr().out
    )
    assert captured_df.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY) == str(
        LOAD_SPLIT_BYTES
    )


@pytest.mark.parametrize("bloom_words", [1_000, 1])
def test_in_place_option_does_not_change_cleaned_rows(
    spark, odd_tables, monkeypatch, bloom_words
):
    monkeypatch.setattr(joins, "MOST_BLOOM_WORDS", bloom_words)
    # Hashing skips nulls, so these two distinct lines produce a hash collision.
    colliding_lines = [
        inputs.StagedLine(-1, customer_id="X", country=None),
        inputs.StagedLine(-2, customer_id=None, country="X"),
    ]
    staging_df = read_staging(spark, odd_tables).union(
        inputs.frame(spark, colliding_lines)
    )
    assert_same_rows(
        *(
            build_cleaned(staging_df, in_place=in_place).drop("cleaned_at")
            for in_place in (True, False)
        )
    )


def test_load_session_preserves_caller_config(large):
    conf_before = large.conf.getAll
    session = get_load_session(large)
    assert large.conf.getAll == conf_before and get_load_session(session) is session
    assert broadcast_capacity(session) < 0


def test_split_by_ids_separates_matched_and_unmatched_rows(any_size):
    matched = [(-(2**63),), (-1,), (0,), (63,), (63,), (2**63 - 1,)]
    unmatched = [(-65,), (1,), (64,), (127,), (None,)]
    df, ids_df = (
        inputs.frame(any_size, rows, "id bigint")
        for rows in (matched + unmatched, [*matched, (None,)])
    )
    for actual_df, expected in zip(
        joins.split_by_ids(df, ids_df), (matched, unmatched), strict=True
    ):
        assert_same_rows(actual_df, expected)


def test_retraction_does_not_shuffle_retained_rows(
    frugal, few_lines, monkeypatch, capsys
):
    def explain_and_replace_partitions(warehouse, table, df, **options):
        df.explain()
        original_replace_partitions(warehouse, table, df, **options)

    original_replace_partitions = Warehouse.replace_partitions
    monkeypatch.setattr(Warehouse, "replace_partitions", explain_and_replace_partitions)
    discover_queries()["retract_nightly_loads"](frugal, few_lines).explain()
    assert not re.search(
        "Exchange rangepartitioning|SortMergeJoin", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query", ["upsert_dim_product", "top_products", "similar_descriptions"]
)
def test_product_queries_sort_only_candidate_duplicates(
    spark, tmp_path, monkeypatch, query
):
    def capture_dedup_input(df, *args):
        raise PlanCaptured(df)

    lines = [inputs.StagedLine(i, quantity=i % 1000) for i in range(1010)]
    monkeypatch.setattr(dedup, "deduplicate", capture_dedup_input)
    with pytest.raises(PlanCaptured) as exc_info:
        discover_queries()[query](
            spark, inputs.write_tables(tmp_path / "tables", {"staging_lines": lines})
        )
    assert 20 <= exc_info.value.args[0].count() < 60


def test_recommendation_candidates_are_not_materialized_before_ranking(
    spark, odd_tables, monkeypatch
):
    def spy_materialize(df):
        if "position" in df.columns:
            raise PlanCaptured(df)
        materialized_columns.append(set(df.columns))
        return original_materialize(df)

    materialized_columns = []
    original_materialize = recommendations.materialize
    monkeypatch.setattr(recommendations, "materialize", spy_materialize)
    with pytest.raises(PlanCaptured):
        discover_queries()["product_recommendations"](spark, odd_tables)
    assert not any(
        {"customer_id", "affinity"} <= columns for columns in materialized_columns
    )


def test_page_rank_does_not_shuffle_scores_that_fit_in_memory(
    frugal, monkeypatch, capsys
):
    def explain_and_materialize(df):
        if "score" in df.columns:
            df.explain()
        return original_materialize(df)

    original_materialize = graph.materialize
    monkeypatch.setattr(graph, "materialize", explain_and_materialize)
    edges_df = inputs.frame(
        frugal,
        [("a", "b", 1), ("a", "c", 1)],
        "one string, other string, weight bigint",
    )
    scores_df = graph.page_rank(
        graph.symmetrize_edges(edges_df, "one", "other", "weight"),
        iterations=2,
        damping=0.5,
    )
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    assert_same_rows(scores_df, [("a", 2, 5 / 12), ("b", 1, 7 / 24), ("c", 1, 7 / 24)])
