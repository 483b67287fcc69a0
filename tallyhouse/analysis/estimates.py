"""Approximate aggregations using sketches: fixed-size summaries that Spark builds per task and then merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import completed
from tallyhouse.analysis.trends import TOTAL_LABEL
from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import match_key, fill_unknown
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# A HyperLogLog sketch of 2^15 buckets has a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
_DISTINCT_COUNT_COLUMNS = {
    "invoices": "invoice_no",
    "products": "stock_code",
    "customers": "customer_id",
}

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCH_GROUPS = 1_000


def monthly_sketches(staging: DataFrame) -> DataFrame:
    """Compute each month's raw row count and HyperLogLog sketches of its invoices, products and customers."""
    sketch_aggs = {
        name: F.hll_sketch_agg(match_key(column), _HLL_LG_CONFIG_K)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    by_month = staging.filter("invoice_date IS NOT NULL").groupBy(
        *alias_columns(month=month_start("invoice_date"))
    )
    return by_month.agg(*alias_columns(raw_rows="count(*)", **sketch_aggs))


def approx_distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts from `monthly_sketches` without rescanning the lines."""
    periods = F.expr(
        f"explode(array(left(string(month), 7), left(string(month), 4), '{TOTAL_LABEL}'))"
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(*alias_columns(raw_rows="sum(raw_rows)", **estimates))
    )


def approx_invoice_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 values of completed orders per country.

    The sketch has only 15 digits of precision, so each estimate is replaced with the nearest actual order value.
    """
    sales = completed(lines).filter("invoice_no IS NOT NULL")
    order_value_agg = alias_columns(
        value="CAST(sum(transaction_value) AS decimal(28,4))"
    )
    orders = sales.groupBy(
        "invoice_no", *alias_columns(country=fill_unknown("country"))
    ).agg(*order_value_agg)
    orders = materialize(orders.drop("invoice_no"))
    estimates = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    country_quantiles = materialize(
        orders.groupBy("country").agg(*alias_columns(estimates=estimates))
    )
    nearest_aggs = {
        name: f"min_by(value, abs(value - estimates[{index}]))"
        for index, name in enumerate(_QUANTILES)
    }
    return (
        lookup(orders, country_quantiles, ["country"])
        .groupBy("country")
        .agg(*alias_columns(orders="count(*)", **nearest_aggs))
    )


def approx_frequent_products(staging: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all stock codes on more than `min_share` of the raw rows that have a code, and none below half that share.

    The sketch error is under a quarter of `min_share`, so the cutoff is the midpoint, `0.75 * min_share`.
    """
    codes = staging.select(*alias_columns(code=match_key("stock_code"))).dropna()
    sketch_size = round(20 / min_share)
    # Sketch each group of input partitions separately and sum the counts, so no task merges every partition's sketch.
    partition_groups = codes.groupBy(
        *alias_columns(splits=F.spark_partition_id() % _SKETCH_GROUPS)
    )
    sketches = materialize(
        partition_groups.agg(
            *alias_columns(
                lines="count(*)",
                leaders=f"approx_top_k(code, {sketch_size}, {sketch_size})",
            )
        )
    )
    top_codes = sketches.select(F.inline("leaders").alias("stock_code", "lines"))
    estimates = top_codes.groupBy("stock_code").agg(
        *alias_columns(estimated_lines="sum(lines)")
    )
    return estimates.filter(
        F.col("estimated_lines")
        > sketches.agg(F.sum("lines")).scalar() * (0.75 * min_share)
    )
