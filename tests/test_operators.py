"""Test joins, row numbering and running aggregates against brute force, with one key holding a third of the rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.joins import (
    fits_broadcast,
    lookup,
    prefilter_by_keys,
    tiled_join,
)
from tallyhouse.operators.ordered import (
    number_rows,
    running,
    running_max,
    running_min,
    running_sum,
)
from tallyhouse.operators.skew import HotKeys
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.inputs import frame

SCHEMA = "id bigint, key string, value bigint"


def generate_skewed_rows(count: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 6 + list("abcdefghijklmn")
    return [
        (row_id, rng.choice(keys), rng.choice([None, *range(-9, 30)]))
        for row_id in range(count)
    ]


def largest_partition_fraction(df) -> float:
    sizes = Counter(to_tuples(df.select(F.spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def test_hot_keys_detects_only_skewed_keys(large):
    df = frame(large, generate_skewed_rows(600), SCHEMA)
    assert_same_rows(
        df.filter(HotKeys.find(df, ["key"]).holds(["key"])).select("key").distinct(),
        [["hot"], [None]],
    )
    assert not HotKeys.find(df, ["id"])
    assert not HotKeys.find(df.limit(0), ["key"])


@pytest.mark.parametrize("count", [0, 500])
def test_row_numbers_are_consecutive_in_sort_order(any_size, count):
    rows = [
        (row_id, key or "", value) for row_id, key, value in generate_skewed_rows(count)
    ]
    numbered_df = number_rows(
        frame(any_size, rows, SCHEMA), "number", ["key", F.desc("id")], start=5
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1], -row[0]))
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=5)],
    )


@pytest.mark.parametrize(
    ("group_by", "include_current"), [(["key"], True), (["key"], False), ([], True)]
)
def test_running_aggregates(any_size, group_by, include_current):
    rows = generate_skewed_rows(400)
    aggregates = {
        "total": running_sum("value"),
        "low": running_min("value"),
        "high": running_max("value"),
    }
    actual = running(
        frame(any_size, rows, SCHEMA),
        group_by,
        ["id"],
        aggregates,
        include_current=include_current,
    )
    expected = []
    for row_id, key, value in rows:
        window = [
            v
            for _, k, v in rows[: row_id + include_current]
            if v is not None and (k == key or not group_by)
        ]
        expected.append(
            (
                row_id,
                key,
                value,
                *(agg(window) if window else None for agg in (sum, min, max)),
            )
        )
    assert_same_rows(actual, expected)


def test_running_aggregate_splits_hot_key_across_partitions(large):
    df = frame(large, [(row_id, "hot", 1) for row_id in range(2000)], SCHEMA)
    assert (
        largest_partition_fraction(
            running(df, ["key"], ["id"], {"n": running_sum("1")}).filter("n > 0")
        )
        < 0.4
    )


@pytest.mark.parametrize(
    ("how", "null_safe"), [("left", False), ("left", True), ("inner", False)]
)
def test_lookup(any_size, how, null_safe):
    rows = generate_skewed_rows(300)
    labels = {"hot": "H", "a": "A", None: "N", "unused": "U"}
    lookup_df = frame(any_size, labels.items(), "key string, label string")
    joined = [
        (*row, labels.get(row[1]) if row[1] or null_safe else None) for row in rows
    ]
    actual = lookup(frame(any_size, rows, SCHEMA), lookup_df, ["key"], how, null_safe)
    assert_same_rows(actual, [row for row in joined if how == "left" or row[-1]])


def test_lookup_distributes_exact_duplicates_across_partitions(large):
    duplicates_df = large.range(4000, numPartitions=32).select(
        F.lit("hot").alias("key")
    )
    lookup_df = frame(large, [("hot", "H")], "key string, label string")
    assert (
        largest_partition_fraction(
            lookup(duplicates_df.checkpoint(), lookup_df, ["key"], "inner")
        )
        < 0.6
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(
            frame(spark, [(1,)], "key int"), frame(spark, [(1,)], "key bigint"), ["key"]
        )


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert fits_broadcast(frame(session, [("x" * 900,)], "text string"))
    assert not fits_broadcast(frame(session, [("x" * 1100,)], "text string"))
    assert not fits_broadcast(
        frame(session, [(["x" * 600] * 2,)], "texts array<string>")
    )


def test_tiled_join_returns_each_match_once(any_size):
    left = generate_skewed_rows(120)
    right = generate_skewed_rows(90, seed=2)
    input_dfs = frame(any_size, left, SCHEMA), frame(
        any_size, right, "other_id bigint, key string, other bigint"
    )
    expected = [(a[0], b[0]) for a in left for b in right if a[1] and a[1] == b[1]]
    assert_same_rows(tiled_join(*input_dfs, ["key"]).select("id", "other_id"), expected)


@pytest.mark.parametrize(
    ("forward", "few"), [(False, False), (False, True), (True, False)]
)
def test_asof_join(any_size, forward, few):
    rows, events = (
        [row for row in generate_skewed_rows(200, seed) if row[2] is not None]
        for seed in (3, 4)
    )
    input_dfs = frame(any_size, rows, SCHEMA), frame(any_size, events, SCHEMA)
    actual = asof_join(
        *input_dfs, ["key"], "value", "id", "match", forward=forward, rows_are_few=few
    )
    expected = []
    for row_id, key, time in rows:
        candidates = [
            (t, n)
            for n, k, t in events
            if key and k == key and (t >= time if forward else t <= time)
        ]
        expected.append(
            (row_id, (min if forward else max)(candidates, default=(None, None))[1])
        )
    assert_same_rows(actual.selectExpr("id", "match.id AS match_id"), expected)


def test_conform_to_schema_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="missing: price"):
        conform_to_schema(spark.range(1), "id bigint, price double")


@pytest.mark.parametrize(("bloom_words", "most_strays"), [(1_000, 400), (1, 0)])
def test_prefilter_drops_unmatched_rows_when_keys_cannot_be_broadcast(
    large, monkeypatch, bloom_words, most_strays
):
    monkeypatch.setattr(joins, "MOST_BLOOM_WORDS", bloom_words)
    df = large.range(30_000).selectExpr(
        "id", "if(id < 10000, 0, id) AS buyer", "if(id % 2 = 0, 'A', NULL) AS code"
    )
    keys_df = large.range(0, 30_000, 10).selectExpr("int(id) AS buyer", "'A' AS code")
    actual_ids = {
        row.id
        for row in prefilter_by_keys(df, keys_df.union(keys_df.limit(5))).collect()
    }
    matching_ids = {*range(0, 10_000, 2), *range(10_000, 30_000, 10)}
    assert matching_ids <= actual_ids and len(actual_ids - matching_ids) <= most_strays
