"""Test the pipeline from staging to reports on 22 edge-case lines, against hand-calculated results."""

from decimal import Decimal as D

import pytest

from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import build_cleaned
from tallyhouse.layers.dimensions import build_dimensions
from tallyhouse.layers.fact import build_fact_sales
from tallyhouse.quality import checks, profiling
from tallyhouse.reports import adjustments, business
from tallyhouse.scratch import materialize
from tests.support.compare import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def analytics(edge_lines):
    return materialize(build_analytics(build_cleaned(edge_lines)))


@pytest.fixture(scope="module")
def dimensions(analytics):
    return build_dimensions(analytics)


@pytest.fixture(scope="module")
def fact(analytics, dimensions):
    return materialize(build_fact_sales(analytics, dimensions))


def test_quality_report_is_case_sensitive_and_includes_duplicates(edge_lines):
    values = [value for _, _, value in to_tuples(profiling.quality_report(edge_lines))]
    assert values == [22, 8, 2, 4, 2, 6, 1, 1, 3, 2, 14, 7, 3, 3]


def test_cleaned_lines_have_expected_status_quality_flag_and_amounts(analytics):
    columns = [
        "source_staging_id",
        "transaction_status",
        "data_quality_flag",
        "transaction_value",
        "net_revenue",
    ]
    assert_same_rows(
        analytics.select(*columns),
        [
            (1, "Completed", "Valid", D("15.30"), D("15.30")),
            (5, "Completed", "Valid", D("3.045"), D("3.045")),
            (6, "Completed", "Valid", D("5.10"), D("5.10")),
            (7, "Cancelled", "Valid", D("-5.10"), D("-5.10")),
            (8, "Adjustment", "Missing Description", 0, 0),
            (10, "Adjustment", "Missing Customer ID", -4, 0),
            (11, "Completed", "Missing Customer ID", D("12.50"), D("12.50")),
            (12, "Cancelled", "Valid", D("-1.25"), D("-1.25")),
            (13, "Review", "Negative Unit Price", -100, 0),
            (14, "Review", "Zero Unit Price", 0, 0),
            (15, "Review", "Zero Quantity", 0, 0),
            (16, "Completed", "Missing Invoice Number", D("1.25"), D("1.25")),
            (17, "Completed", "Missing Stock Code", 10, 10),
            (18, "Completed", "Missing Country", D("2.50"), D("2.50")),
            (19, "Cancelled", "Valid", D("1.25"), D("1.25")),
            (20, "Adjustment", "Missing Invoice Number", D("-3.75"), 0),
            (21, "Completed", "Valid", 10, 10),
            (22, "Review", "Valid", None, 0),
        ],
    )


def test_early_january_date_keeps_calendar_year_with_prior_year_iso_week(analytics):
    sunday = to_tuples(checks.calendar_sample(analytics, size=3))[-1]
    assert sunday[2:] == (2011, 1, 1, "January", 52, 2, "Sunday", 10, 1)


def test_most_frequent_description_tie_resolves_to_null(dimensions):
    assert_same_rows(
        dimensions["dim_product"],
        [
            (1, "UNKNOWN", "Unknown Product"),
            (2, "10A", "RED MUG"),
            (3, "20", 'FRAME 7" OAK, SMALL'),
            (4, "30", "Description Unavailable"),
            (5, "40", "TEA TIN"),
            (6, "B", "Bad debt"),
        ],
    )


def test_surrogate_keys_are_assigned_in_lexicographic_order(dimensions):
    assert_same_rows(
        dimensions["dim_customer"], enumerate(["UNKNOWN", "10", "11", "9"], start=1)
    )
    assert_same_rows(
        dimensions["dim_country"],
        enumerate(["Unknown", "EIRE", "France", "United Kingdom"], start=1),
    )


def test_undated_line_is_reported_as_missing_from_fact_table(
    analytics, dimensions, fact
):
    assert to_tuples(checks.missing_keys(analytics, dimensions)) == [(1, 1, 0, 0)]
    assert to_tuples(checks.fact_row_count_check(analytics, fact)) == [(18, 17, "FAIL")]
    assert to_tuples(
        checks.fact_row_count_check(analytics.filter("source_staging_id != 21"), fact)
    ) == [(17, 17, "PASS")]


def test_totals(analytics, fact):
    assert to_tuples(checks.revenue_totals(analytics)) == [
        (D("59.70"), D("7.60"), D("7.75"), D("54.60"))
    ]
    assert to_tuples(business.sales_kpis(fact)) == [(D("49.70"), D("44.60"), 5, 26, 3)]
    assert to_tuples(business.cancellation_rate(fact)) == [(13, 3, D("23.08"))]
    assert to_tuples(adjustments.adjustment_count(analytics)) == [(2,)]


def test_monthly_growth_skips_empty_months_and_is_null_after_zero_revenue(
    fact, dimensions
):
    assert to_tuples(business.monthly_growth(fact, dimensions["dim_date"])) == [
        (2010, 12, "December", D("18.35"), None, None),
        (2011, 1, "January", 0, D("18.35"), -100),
        (2011, 3, "March", D("11.25"), 0, None),
        (2011, 4, "April", 15, D("11.25"), D("33.33")),
    ]


def test_rankings_are_sorted_by_revenue_descending(fact, dimensions):
    assert to_tuples(business.country_performance(fact, dimensions["dim_country"])) == [
        ("United Kingdom", D("29.60"), 5, 1),
        ("EIRE", D("12.50"), 4, 1),
        ("Unknown", D("2.50"), 1, 1),
        ("France", 0, 3, 1),
    ]
    products = [
        (row[1], *row[3:])
        for row in to_tuples(business.top_products(fact, dimensions["dim_product"]))
    ]
    assert products == [
        ("10A", D("20.40"), 8),
        ("40", D("16.25"), 13),
        ("UNKNOWN", 10, 2),
        ("20", D("3.05"), 3),
    ]


def test_guests_rank_as_one_customer_unless_excluded(fact, dimensions):
    ranking = [("9", D("32.10")), ("UNKNOWN", D("12.50")), ("10", 0), ("11", 0)]
    assert (
        to_tuples(business.top_customers(fact, dimensions["dim_customer"])) == ranking
    )
    known_customers_df = business.top_customers(
        fact, dimensions["dim_customer"], size=2, include_unknown=False
    )
    assert to_tuples(known_customers_df) == [ranking[0], ranking[2]]
