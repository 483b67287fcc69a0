"""Entry points that fit a model to the staged lines in a data directory, report holdout scores and return predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis.lines import read_sales_lines
from tallyhouse.models import (
    cancellation_risk,
    clusters,
    demand,
    recommendations,
    repeat_purchase,
)
from tallyhouse.models.evaluation import Evaluated, report_scores
from tallyhouse.storage.warehouse import Warehouse


def _run_model(
    spark: SparkSession, data_dir: str, model_fn: Callable[[DataFrame], Evaluated]
) -> DataFrame:
    predictions, scores = model_fn(read_sales_lines(spark, data_dir))
    report_scores(Warehouse.in_scratch(spark), model_fn.__name__, scores)
    return predictions


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return clusters.cluster_customers(read_sales_lines(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of buying again within 90 days, alongside the actual outcome."""
    return _run_model(spark, data_dir, repeat_purchase.repeat_purchase_model)


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent sale's probability of cancellation within 30 days, alongside the actual outcome."""
    return _run_model(spark, data_dir, cancellation_risk.cancellation_risk_model)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer, excluding those already purchased."""
    return _run_model(spark, data_dir, recommendations.product_recommendations)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last four weeks."""
    return _run_model(spark, data_dir, demand.product_demand_forecast)
