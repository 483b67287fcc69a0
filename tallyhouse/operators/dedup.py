"""Aggregation-based deduplication, so duplicates are combined map-side into one row per task before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.joins import lookup, prefilter_by_keys, split_by_bloom_filter
from tallyhouse.scratch import materialize


def _build_key_expressions(
    keys: Sequence[str], ignore_case: Sequence[str]
) -> dict[str, str]:
    return {
        f"_key_{key}": f"upper({key})" if key in ignore_case else key for key in keys
    }


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order_by: str, ignore_case: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order_by` unchanged.

    Key comparison is null-safe, and the keys in `ignore_case` are compared in upper case.
    """
    key_exprs = _build_key_expressions(keys, ignore_case)
    # Shuffle the original value only when it differs from the upper-case key, which is shuffled anyway.
    payload_cols = [f"nullif({key}, _key_{key}) AS {key}" for key in ignore_case]
    payload_cols += [name for name in rows.columns if name not in (*keys, order_by)]
    aggs = {order_by: f"min({order_by})"}
    if payload_cols:
        aggs["_first"] = f"min_by(struct({', '.join(payload_cols)}), {order_by})"
    groups = (
        rows.select("*", *alias_columns(**key_exprs))
        .groupBy(*key_exprs)
        .agg(*alias_columns(**aggs))
    )

    def build_output_expr(name: str) -> str:
        if name in ignore_case:
            return f"coalesce(_first.{name}, _key_{name})"
        if name in keys:
            return f"_key_{name}"
        return name if name == order_by else f"_first.{name}"

    return groups.select(
        *alias_columns(**{name: build_output_expr(name) for name in rows.columns})
    )


def _find_duplicate_fingerprints(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `_fingerprint` hash of their keys, and the fingerprints that occur more than once.

    This shuffles eight bytes per row and rules out nearly all rows. Only the rest need a full key comparison.
    """
    hashed = rows.withColumn("_fingerprint", F.xxhash64(*keys))
    return hashed, materialize(
        hashed.groupBy("_fingerprint").count().filter("count > 1").drop("count")
    )


def deduplicate_in_place(
    rows: DataFrame, keys: Sequence[str], order_by: str, ignore_case: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as `deduplicate`, but sort and shuffle only the potential duplicates.

    All other rows keep their partitioning and order. `rows` is read three times, so pass a stored DataFrame.
    """
    key_exprs = _build_key_expressions(keys, ignore_case)
    hashed, duplicate_hashes = _find_duplicate_fingerprints(
        rows.select("*", *alias_columns(**key_exprs)), list(key_exprs)
    )
    candidates, unique_rows = (
        df.select(*rows.columns)
        for df in split_by_bloom_filter(hashed, duplicate_hashes)
    )
    return unique_rows.unionByName(deduplicate(candidates, keys, order_by, ignore_case))


def _aggregate_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(*alias_columns(group_size="count(*)", first_id=f"min({id_col})"))
        .filter("group_size > 1")
    )


def find_duplicate_groups(
    rows: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per duplicated combination of `keys`, with its `group_size` and `first_id`."""
    return _aggregate_duplicate_keys(
        prefilter_by_keys(*_find_duplicate_fingerprints(rows, keys)), keys, id_col
    )


def find_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], id_col: str, ignore_case: Sequence[str] = ()
) -> DataFrame:
    """Return every row that has a duplicate on `keys`, with its group's `group_size` and `first_id`."""
    key_exprs = _build_key_expressions(keys, ignore_case)
    hashed, duplicate_hashes = _find_duplicate_fingerprints(
        rows.select("*", *alias_columns(**key_exprs)), list(key_exprs)
    )
    candidates = materialize(
        lookup(hashed, duplicate_hashes, ["_fingerprint"], "left_semi")
    )
    groups = materialize(_aggregate_duplicate_keys(candidates, list(key_exprs), id_col))
    return lookup(candidates, groups, list(key_exprs), "inner", null_safe=True).drop(
        "_fingerprint", *key_exprs
    )


def most_frequent_value(
    rows: DataFrame, key: str, value: str, weight: str = "1", within: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent `value` (the mode) for each `key`, comparing both as case-insensitive strings.

    Null counts as a value and wins ties; other ties go to the lowest upper-case string. The key and value are
    returned in their lowest-sorting original casing. Each row counts `weight` times, and `within` lists
    additional grouping columns.
    """
    value_counts = rows.groupBy(
        *within, *alias_columns(_key=F.upper(key), _candidate=F.upper(value))
    ).agg(
        *alias_columns(
            _votes=f"sum({weight})",
            _key_spelling=f"min({key})",
            _spelling=f"min({value})",
        )
    )
    mode_expr = "min(struct(-_votes, _candidate, _spelling))._spelling"
    return (
        value_counts.groupBy(*within, "_key")
        .agg(*alias_columns(**{key: "min(_key_spelling)", value: mode_expr}))
        .drop("_key")
    )
