"""The audit log: one row per completed load, with its source and output row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.operators.frames import conform_to_schema, union_by_name
from tallyhouse.operators.ordered import number_rows, running, running_max
from tallyhouse.schemas import AUDIT_SCHEMA, AUDIT_TABLE
from tallyhouse.storage.warehouse import Warehouse


def build_audit_row(
    spark: SparkSession, step: str, source: DataFrame | int, output: DataFrame | int
) -> DataFrame:
    """Build one row with a step's source, output and removed row counts, from DataFrames or precomputed counts."""
    partial_counts = (
        (
            spark.range(1, numPartitions=1).select(F.lit(df_or_count).alias(name))
            if isinstance(df_or_count, int)
            else df_or_count.select(F.lit(1).alias(name))
        )
        for name, df_or_count in {"source": source, "output": output}.items()
    )
    counts_df = union_by_name(partial_counts).agg(
        *alias_columns(
            source_rows="coalesce(sum(source), 0)",
            output_rows="coalesce(sum(output), 0)",
        )
    )
    return counts_df.select(
        *alias_columns(etl_step=F.lit(step)),
        "*",
        *alias_columns(rows_removed="source_rows - output_rows"),
    )


def log_load(
    warehouse: Warehouse,
    step: str,
    source: DataFrame | int,
    output: DataFrame | int,
    label: str,
) -> None:
    """Append a step's audit row with the next audit id. Idempotent: does nothing if `label` is already logged."""
    if warehouse.has_load(AUDIT_TABLE, label):
        return
    metadata_cols = {
        "audit_id": F.lit(warehouse.next_row_id(AUDIT_TABLE, "audit_id")),
        "executed_at": F.localtimestamp(),
    }
    entry_df = build_audit_row(warehouse.spark, step, source, output).withColumns(
        metadata_cols
    )
    warehouse.append(
        AUDIT_TABLE, conform_to_schema(entry_df, AUDIT_SCHEMA), label=label
    )


def audit_history(audit_df: DataFrame) -> DataFrame:
    """Return the log newest first, with a row count reconciliation flag and each step's change in source rows."""
    with_previous_df = running(
        audit_df,
        group_by=["etl_step"],
        order_by=["executed_at", "audit_id"],
        aggregates={
            "previous": running_max("struct(executed_at, audit_id, source_rows)")
        },
        include_current=False,
    )
    numbered_df = number_rows(
        with_previous_df, "position", [F.desc("executed_at"), F.desc("audit_id")]
    )
    return numbered_df.select(
        *audit_df.columns,
        "position",
        *alias_columns(
            adds_up="coalesce(rows_removed = try_subtract(source_rows, output_rows), false)",
            source_change="source_rows - previous.source_rows",
        ),
    ).orderBy("position")


def unfinished_runs(audit_df: DataFrame, steps: Sequence[Sequence[str]]) -> DataFrame:
    """Return the runs that logged the first of `steps` but not all the others, identified by their first audit row.

    Each step is a sequence of the aliases it has been logged under, and is reported by the first alias.
    The log has no run id, so each row is assigned to the most recent run that started before it.
    """
    canonical_step = first_matching_label(
        {aliases[0]: F.col("etl_step").isin(*aliases) for aliases in steps}
    )
    run_start = F.when(
        F.col("step") == steps[0][0], F.struct("executed_at", "audit_id")
    )
    entries_df = running(
        audit_df.withColumn("step", canonical_step).filter("step IS NOT NULL"),
        group_by=[],
        order_by=["executed_at", "audit_id"],
        aggregates={"run": running_max(run_start)},
    )
    grouped_by_run = entries_df.filter("run IS NOT NULL").groupBy(
        *alias_columns(audit_id="run.audit_id", started_at="run.executed_at")
    )
    missing_steps = F.array_except(
        F.lit([aliases[0] for aliases in steps]), F.collect_set("step")
    ).cast("array<string>")
    return grouped_by_run.agg(
        *alias_columns(last_logged_at="max(executed_at)", missing_steps=missing_steps)
    ).filter("size(missing_steps) > 0")
