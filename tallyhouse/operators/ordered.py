"""Row numbering and running aggregates that never move a whole table, or a hot group, into a single partition.

Both range-partition the rows into slices, process each slice independently and then add an offset from the
preceding slices. Range boundaries are sampled, so the slices are materialized before anything depends on them.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import Expression, as_column
from tallyhouse.operators.joins import equi_join
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

type Ordering = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, output_col: str, order_by: Ordering, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. They are deterministic if `order_by` is a total order."""
    sliced = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=start,
    )
    row_number_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + (_index & {_INDEX_MASK})"
    return sliced.withColumn(output_col, F.expr(row_number_expr)).drop(
        "_slice", "_index"
    )


def get_next_id(table: DataFrame, id_col: str) -> int:
    """Return the maximum of `id_col` plus one, or 1 if the table is empty."""
    return (table.agg(F.max(id_col)).first()[0] or 0) + 1


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a function that combines two partial aggregates."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Expression) -> RunningAggregate:
    """Define a cumulative sum. The running sum of `"1"` gives the row number within a group."""
    return RunningAggregate(as_column(value), F.sum, operator.add)


def running_min(value: Expression) -> RunningAggregate:
    """Define a cumulative minimum."""
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: Expression) -> RunningAggregate:
    """Define a cumulative maximum. For a struct that starts with the ordering columns, this is the latest value."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates within each group, ignoring nulls.

    Regular groups use a plain window; hot groups are range-partitioned. `order_by` should be a total order, as
    tied rows cannot be split across slices. Pass `hot` to reuse hot keys across chained calls on the same groups.
    """

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        frame_end = Window.currentRow if include_current else -1
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return input_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    if hot is None:
        df = materialize(df)
        hot = HotKeys.find(df, group_by)
    elif hot:
        df = materialize(df)
    if not hot:
        return apply_window(df, group_by)

    is_hot = hot.holds(group_by)
    range_partitioned = df.filter(is_hot).repartitionByRange(*group_by, *order_by)
    sliced = materialize(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    # Hash partitioning would assign several slices to one task and leave others idle.
    partitioned_by_slice = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    hot_results = _add_slice_offsets(
        apply_window(partitioned_by_slice, [*group_by, "_slice"]),
        sliced,
        group_by,
        aggregates,
    )
    return (
        apply_window(df.filter(~is_hot), group_by).unionByName(hot_results)
        if group_by
        else hot_results
    )


def _add_slice_offsets(
    partial_results: DataFrame,
    sliced: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*group_by, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            *group_by,
            "_slice",
            F.struct(
                *(
                    agg.aggregate(name).over(preceding_slices).alias(name)
                    for name, agg in aggregates.items()
                )
            ),
        )
        .toDF(*group_by, "_slice", "_carried")
    )
    totals = {}
    for name, agg in aggregates.items():
        partial = F.col(name)
        offset = F.col("_carried")[name]
        totals[name] = F.coalesce(agg.combine(offset, partial), offset, partial).cast(
            partial_results.schema[name].dataType
        )
    # Safe to broadcast: groups are contiguous, so there are no more offset rows than slices plus hot keys.
    joined = equi_join(
        partial_results,
        F.broadcast(offsets),
        [*group_by, "_slice"],
        "inner",
        null_safe=True,
    )
    return joined.withColumns(totals).drop("_slice", "_carried")
