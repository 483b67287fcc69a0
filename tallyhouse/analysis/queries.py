"""Query entry points that each run one analysis on the staging data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import (
    baskets,
    cancellations,
    customers,
    estimates,
    invoices,
    products,
    trends,
)
from tallyhouse.analysis.lines import read_sales_lines
from tallyhouse.layers.cleaned import build_cleaned
from tallyhouse.layers.dimensions import PRODUCT_DIM
from tallyhouse.scratch import materialize
from tallyhouse.session import get_load_session
from tallyhouse.sources.tables import read_staging
from tallyhouse.storage.warehouse import Warehouse


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, invoices and customers by month, quarter, year and overall, per country and in total."""
    return trends.sales_rollup(read_sales_lines(spark, data_dir))


def weekday_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices, units and revenue by day of week and hour."""
    return trends.weekday_hour_pattern(read_sales_lines(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily net revenue series per country, with rolling and year-to-date totals."""
    return trends.daily_revenue_trend(read_sales_lines(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth over the same days of each month."""
    return trends.like_for_like_growth(read_sales_lines(spark, data_dir))


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products for each country and quarter."""
    return products.top_products_by_market(read_sales_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share: the first 80, next 15 and last 5 percent."""
    return products.product_abc_classes(read_sales_lines(spark, data_dir))


def service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue from freight and other services separately from goods."""
    return products.service_revenue(read_sales_lines(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into price, volume, and gained and lost product effects."""
    return products.price_volume_bridge(read_sales_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prevailing price over time as validity periods."""
    return products.product_price_history(read_sales_lines(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed lines whose price is an outlier relative to the product's median price."""
    return products.price_outliers(read_sales_lines(spark, data_dir))


def adjustment_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value stock losses at each product's last selling price."""
    return products.adjustment_valuation(read_sales_lines(spark, data_dir))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per invoice with its size, value and consistency checks."""
    return invoices.invoice_summary(read_sales_lines(spark, data_dir))


def stratified_invoice_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 5% sample of invoices, stratified by country, and store their lines for inspection."""
    staging_df = read_staging(spark, data_dir)
    sample_df = materialize(invoices.stratified_invoice_sample(staging_df))
    Warehouse.in_scratch(spark).replace(
        "sampled_lines", invoices.get_invoice_lines(staging_df, sample_df)
    )
    return sample_df


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's customer concentration and reliance on guest purchases."""
    return customers.country_concentration(read_sales_lines(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's active period, purchase frequency, product variety and top product."""
    return customers.customer_profile(read_sales_lines(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's country over time as validity periods."""
    return customers.customer_country_history(read_sales_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase month cohort."""
    return customers.cohort_retention(read_sales_lines(spark, data_dir))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change by new, retained, reactivated and lapsed customers."""
    return customers.customer_revenue_bridge(read_sales_lines(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_segments(read_sales_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the latest prior sale with the same product and customer."""
    return cancellations.match_cancellations(read_sales_lines(spark, data_dir))


def cancellations_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations by original sale month and months elapsed since the sale."""
    return cancellations.cancellations_by_sale_month(read_sales_lines(spark, data_dir))


def allocate_cancelled_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate cancelled units to prior sales in FIFO order."""
    return cancellations.allocate_cancelled_units(read_sales_lines(spark, data_dir))


def product_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's cancellation rate with the overall rate."""
    return cancellations.product_cancellation_rates(read_sales_lines(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs with their confidence and lift."""
    return baskets.product_pairs(read_sales_lines(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with up to three antecedent products and one consequent."""
    return baskets.association_rules(read_sales_lines(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families that are connected in the co-purchase graph."""
    return baskets.product_families(read_sales_lines(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(read_sales_lines(spark, data_dir))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate products by fuzzy matching their descriptions."""
    cleaned_df = build_cleaned(
        read_staging(get_load_session(spark), data_dir), in_place=True
    )
    return baskets.similar_descriptions(PRODUCT_DIM.members(cleaned_df))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice, product and customer counts per period from stored monthly sketches."""
    sketches_df = estimates.monthly_sketches(read_staging(spark, data_dir))
    return estimates.approx_distinct_rollup(
        Warehouse.in_scratch(spark).replace("monthly_sketches", sketches_df)
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order values per country."""
    return estimates.approx_invoice_quantiles(read_sales_lines(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent stock codes by line count, using bounded memory."""
    return estimates.approx_frequent_products(read_staging(spark, data_dir))
