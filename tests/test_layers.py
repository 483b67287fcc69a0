"""Tests for the invariants and options of the warehouse layers."""

from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException

from tallyhouse.functions.numbers import percentage
from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import build_cleaned, classify_status
from tallyhouse.layers.dimensions import COUNTRY_DIM, build_dim_date, build_dimensions
from tallyhouse.layers.fact import build_fact_sales
from tallyhouse.layers.summary import build_line_facts
from tallyhouse.reports import business
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.inputs import StagedLine, frame

texts = st.sampled_from([None, " ", "c1", "C1 ", "é", "É", "e"])
contents = st.lists(
    st.tuples(texts, texts, st.sampled_from([None, -1, 2])), min_size=30, max_size=120
)


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_percentage_avoids_double_rounding(spark, rounding):
    # The last pair falls just below the rounding midpoint, so double rounding would round it up.
    pairs = [(part, whole) for part in range(-9, 10) for whole in (-800, 0, 3, 800)] + [
        (10**10 - 1, 2 * 10**14)
    ]
    actual_df = frame(spark, pairs, "part bigint, whole bigint").select(
        "*", percentage("part", "whole", half_even=rounding == ROUND_HALF_EVEN)
    )
    expected = [
        (
            p,
            w,
            (Decimal(100 * p) / w).quantize(Decimal("0.01"), rounding) if w else None,
        )
        for p, w in pairs
    ]
    assert_same_rows(actual_df, expected)


def test_case_sensitive_deduplication_keeps_case_variants(edge_lines):
    assert (
        build_cleaned(edge_lines, case_sensitive=True).count()
        == build_cleaned(edge_lines).count() + 1
    )


def test_classify_status_accepts_custom_rules(spark):
    classified_df = classify_status(
        frame(spark, [StagedLine(1, quantity=500), StagedLine(2)]),
        {"Bulk": "quantity > 99"},
    )
    assert_same_rows(
        classified_df.select("staging_id", "transaction_status"),
        [(1, "Bulk"), (2, "Review")],
    )


def test_dimension_ignores_spellings_from_dropped_duplicates(spark):
    lines = [
        StagedLine(1, country="Norland"),
        StagedLine(2, country="NORLAND"),
        StagedLine(3, country="unknown"),
    ]
    assert_same_rows(
        COUNTRY_DIM.build(build_cleaned(frame(spark, lines))),
        [(1, "Unknown"), (2, "Norland")],
    )


def test_decimal_overflow_raises_even_without_ansi_mode(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    overflow_df = frame(
        non_ansi_session,
        [StagedLine(1, quantity=2**31 - 1, unit_price=Decimal("99999999"))],
    )
    with pytest.raises(ArithmeticException):
        build_analytics(build_cleaned(overflow_df)).collect()


def test_growth_after_negative_month_uses_signed_denominator(spark):
    lines = [
        StagedLine(1, invoice_no="C1", quantity=-2, invoice_date=datetime(2021, 4, 1)),
        StagedLine(2),
    ]
    analytics_df = build_analytics(build_cleaned(frame(spark, lines)))
    assert to_tuples(
        business.monthly_growth(
            build_line_facts(analytics_df), build_dim_date(analytics_df)
        )
    )[-1][-3:] == (2, -4, -150)


def test_empty_input_produces_unknown_members_and_null_totals(spark):
    analytics_df = build_analytics(build_cleaned(frame(spark, [])))
    dimensions = build_dimensions(analytics_df)
    fact_df = build_fact_sales(analytics_df, dimensions)
    assert [dim_df.count() for dim_df in dimensions.values()] == [0, 1, 1, 1]
    assert to_tuples(business.sales_kpis(fact_df)) == [(None, None, 0, None, 0)]
    assert to_tuples(business.cancellation_rate(fact_df)) == [(0, 0, None)]
