"""Test analyses against hand-calculated results on small inputs with ties, nulls and boundary values."""

from datetime import date, datetime, time
from decimal import Decimal

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.quality.checks import date_key_mismatches
from tallyhouse.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.inputs import StagedLine, frame, write_tables


def day(month: int, day_of_month: int = 1, year: int = 2021) -> date:
    return date(year, month, day_of_month)


def sale(
    customer="7",
    on=day(1),
    price="1",
    code="A1",
    invoice="1",
    quantity=1,
    country="N",
    hour=0,
) -> StagedLine:
    invoice_date = on and datetime.combine(on, time(hour))
    return StagedLine(
        0,
        invoice,
        code,
        None,
        quantity,
        invoice_date,
        price and Decimal(price),
        customer,
        country,
    )


def make_cancellation(quantity=-1, **kwargs) -> StagedLine:
    return sale(invoice="c9", quantity=quantity, **kwargs)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that gives lines IDs from 1 and unique descriptions so none are deduplicated."""

    def run_query(name: str, *lines: StagedLine):
        numbered = [
            line._replace(staging_id=row_id, description=f"{row_id}")
            for row_id, line in enumerate(lines, 1)
        ]
        return discover_queries()[name](
            spark, write_tables(tmp_path, {"staging_lines": numbered})
        )

    return run_query


@pytest.fixture
def scratch(warehouse, monkeypatch) -> Warehouse:
    """Redirect query side outputs to the test warehouse and return it."""
    monkeypatch.setattr(Warehouse, "in_scratch", lambda _: warehouse)
    return warehouse


def test_tied_values_get_same_rfm_score(answer):
    lines = [
        sale("a", day(1, 10), "5"),
        sale("A", day(1, 2), "5", invoice="2"),
        sale("B", day(1, 10), "10"),
    ]
    ignored = [
        sale("unknown", day(6)),
        sale(None, day(6)),
        make_cancellation(customer="C", on=day(6)),
        sale("D", None),
    ]
    assert_same_rows(
        answer(
            "rfm_segments", *lines, sale("C", day(1, 1), "3", invoice=None), *ignored
        ),
        [
            ("A", 0, 2, 10, 2, 4, 2, "242"),
            ("B", 0, 1, 10, 2, 2, 2, "222"),
            ("C", 9, 0, 3, 1, 1, 1, "111"),
        ],
    )


def test_cohort_retention_includes_inactive_months(answer):
    lines = [
        sale("A", day(1, 31), "2"),
        sale("B", day(1), "3"),
        sale("A", day(3), "4"),
        sale("C", day(3), "5"),
    ]
    assert_same_rows(
        answer("cohort_retention", *lines, sale(None, day(5))),
        [
            (day(1), 0, 2, 2, 5, 1.0),
            (day(1), 1, 2, 0, 0, 0.0),
            (day(1), 2, 2, 1, 4, 0.5),
            (day(3), 0, 1, 1, 5, 1.0),
        ],
    )


def test_customer_profile_computes_median_gap_and_breaks_ties_by_lowest_stock_code(
    answer,
):
    lines = [
        sale("A", day(1, 1), "4", "Z1"),
        sale("A", day(1, 2), "4", "B1", "2"),
        sale("A", day(1, 6), "9", None),
    ]
    assert_same_rows(
        answer(
            "customer_profile",
            *lines,
            sale("A", day(1, 6), hour=9),
            sale("B", code=None, invoice=None),
        ),
        [
            ("A", day(1), day(1, 6), 3, 2, 3, 18, 2.5, 4, "B1"),
            ("B", day(1), day(1), 1, 0, 0, 1, None, None, None),
        ],
    )


def test_revenue_bridge_classifies_customers_as_new_retained_lapsed_or_returned(answer):
    lines = [
        sale("A", day(1), "2"),
        sale("A", day(2), "3"),
        sale("B", day(1), "5"),
        sale("B", day(3), "7"),
    ]
    assert_same_rows(
        answer("customer_revenue_bridge", *lines, sale("UNKNOWN", day(4))),
        [
            (day(1), "new", 2, 7, 0),
            (day(2), "retained", 1, 3, 2),
            (day(2), "lapsed", 1, 0, 5),
            (day(3), "lapsed", 1, 0, 3),
            (day(3), "returned", 1, 7, 0),
        ],
    )


def test_country_history_starts_new_period_on_return_to_previous_country(answer):
    countries = [
        (1, "N"),
        (2, "S"),
        (2, "n"),
        (3, None),
        (4, "S"),
        (6, "unknown"),
        (7, "N"),
    ]
    assert_same_rows(
        answer(
            "customer_country_history",
            *(
                sale(on=day(1, day_of_month), country=country)
                for day_of_month, country in countries
            ),
        ),
        [
            ("7", day(1), day(1, 4), "N", 2),
            ("7", day(1, 4), day(1, 7), "S", 1),
            ("7", day(1, 7), None, "N", 1),
        ],
    )


def test_concentration_handles_tied_top_customers_and_guest_only_country(answer):
    lines = [
        sale("9", price="4"),
        sale("10", price="3", invoice="2"),
        sale("10", invoice="3"),
        sale(None, price="2"),
    ]
    assert_same_rows(
        answer("country_concentration", *lines, sale("unknown", country=None)),
        [("N", 10, 2, 1.5, "10", 0.4, 0.2), ("UNKNOWN", 1, 0, None, None, None, 1.0)],
    )


def test_rollup_counts_distinct_invoices_at_each_level(answer):
    lines = [
        sale(on=day(3, 31), price="5"),
        sale(on=day(4), country="all"),
        make_cancellation(customer=None, on=day(4)),
    ]
    rollup = answer("sales_rollup", *lines)
    assert rollup.count() == 16
    assert_same_rows(
        rollup.filter("period IN ('2021-Q1', '2021')"),
        [
            ("2021-Q1", False, "N", 1, 1, 1, 5),
            ("2021-Q1", True, "ALL", 1, 1, 1, 5),
            ("2021", False, "N", 2, 2, 1, 4),
            ("2021", False, "ALL", 1, 1, 1, 1),
            ("2021", True, "ALL", 3, 2, 1, 5),
        ],
    )


def test_rolling_sums_respect_window_bounds_and_year_to_date_resets(answer):
    lines = [
        sale(on=day(12, 31, 2020), price="5"),
        make_cancellation(on=day(1, 2)),
        sale(on=day(1, 28), country=None),
    ]
    trend = answer("daily_revenue_trend", *lines)
    assert trend.count() == 30
    assert_same_rows(
        trend.filter("country = 'N' AND day(sales_date) IN (31, 6, 7, 27, 28)").drop(
            "country"
        ),
        [
            (day(12, 31, 2020), 5, 5, 5, 5),
            (day(1, 6), 0, 4, 4, -1),
            (day(1, 7), 0, -1, 4, -1),
            (day(1, 27), 0, 0, 4, -1),
            (day(1, 28), 0, 0, -1, -1),
        ],
    )


def test_like_for_like_growth_compares_same_month_to_date_period(answer):
    lines = [
        sale(on=day(1, 10), price="4"),
        sale(on=day(1, 11), price="50"),
        make_cancellation(-2, on=day(3)),
    ]
    assert_same_rows(
        answer(
            "like_for_like_growth",
            *lines,
            sale(on=day(4, 10)),
            sale(on=day(4, year=2020), price="2"),
        ).filter("year(month_start) = 2021"),
        [
            (day(1), 10, 4, None, None),
            (day(2), 10, 0, -1, None),
            (day(3), 10, -2, None, None),
            (day(4), 10, 1, -1.5, -0.5),
        ],
    )


def test_abc_class_thresholds_are_inclusive(answer):
    prices = {"B": "40", "A": "40", "C": "15", "D": "5", None: "999"}
    assert_same_rows(
        answer(
            "product_abc_classes",
            *(sale(price=price, code=code) for code, price in prices.items()),
        ),
        [
            ("A", 40, 1, 0.4, "A"),
            ("B", 40, 2, 0.8, "A"),
            ("C", 15, 3, 0.95, "B"),
            ("D", 5, 4, 1.0, "C"),
        ],
    )


def test_modal_price_carries_forward_across_months_without_sales(answer):
    prices = [
        (1, "3"),
        (1, "2"),
        (3, "2"),
        (4, "5"),
        (4, "5"),
        (4, "1"),
        (5, None),
        (6, "2"),
    ]
    assert_same_rows(
        answer(
            "product_price_history",
            *(sale(on=day(month), price=price) for month, price in prices),
        ),
        [
            ("A1", day(1), day(4), 2, 2),
            ("A1", day(4), day(6), 5, 1),
            ("A1", day(6), None, 2, 1),
        ],
    )


def test_price_outliers_flags_fivefold_deviation_from_lower_median(answer):
    prices = ["2", "50", "2.0001", "49.9999", "10", "10", "10", "11", "11", "11"]
    undersized_sample = [sale(price=price, code="B1") for price in prices[:9]]
    assert_same_rows(
        answer(
            "price_outliers",
            *(sale(price=price, quantity=2) for price in prices),
            *undersized_sample,
        ),
        [(1, "A1", 2, 10, "low", -16), (2, "A1", 50, 10, "high", 80)],
    )


def test_service_revenue_includes_only_known_codes_without_digits(answer):
    goods = [sale(price="5"), sale(code=None), sale(price="2", code="unknown")]
    lines = [
        sale(price="3", code="post"),
        make_cancellation(code="POST"),
        sale(price=None, code="FEE"),
        *goods,
    ]
    assert_same_rows(
        answer("service_revenue", *lines), [("POST", 2, 2, 0.2), ("FEE", 1, 0, 0.0)]
    )


def test_cancellation_matches_latest_sale_at_or_before_its_timestamp(answer):
    sales = [
        sale(quantity=9, hour=2),
        sale(quantity=3, hour=2),
        sale(quantity=5, hour=8),
    ]
    returns = [
        make_cancellation(-3, hour=2),
        make_cancellation(-2, hour=3),
        make_cancellation(-6, hour=9),
        make_cancellation(None, hour=8),
    ]
    assert_same_rows(
        answer(
            "match_cancellations",
            *sales,
            *returns,
            make_cancellation(hour=1),
            make_cancellation(customer=None, hour=9),
        ),
        [
            (4, 2, 0, "full"),
            (5, 2, 3600, "partial"),
            (6, 3, 3600, "excess"),
            (7, 3, 0, "irregular"),
            (8, None, None, "no_sale"),
            (9, None, None, "unidentified"),
        ],
    )


def test_cancellations_are_attributed_to_original_sale_month(answer):
    returns = [
        make_cancellation(on=day(1, 31)),
        make_cancellation(-4, on=day(3)),
        make_cancellation(None, on=day(3, 2)),
    ]
    lines = [
        sale(on=day(1, 31), quantity=10),
        sale(None, quantity=99),
        *returns,
        make_cancellation(code="B1", on=day(2)),
    ]
    assert_same_rows(
        answer("cancellations_by_sale_month", *lines),
        [(day(1), 0, 1, 1, 0.1), (day(1), 2, 2, 4, 0.5)],
    )


def test_date_key_mismatches_are_classified_by_type(spark):
    month_end = datetime(2021, 1, 31, 23, 59, 59)
    cases = [(20210131, month_end), (None, None), (None, month_end), (20210131, None)]
    cases += [(20210201, month_end), (20200131, month_end), (20210130, month_end)]
    schema = "sales_key bigint, date_key int, invoice_datetime timestamp_ntz, transaction_value decimal(18,4)"
    actual = date_key_mismatches(
        frame(
            spark, [(row_id, *case, None) for row_id, case in enumerate(cases)], schema
        )
    )
    problems = [
        "missing_key",
        "missing_time",
        "wrong_month",
        "wrong_month",
        "wrong_day",
    ]
    assert_same_rows(
        actual.select("sales_key", "problem"), enumerate(problems, start=2)
    )


def test_all_lines_of_sampled_invoices_are_stored(answer, scratch):
    lines = [
        sale(invoice=template.format(number))
        for number in range(21)
        for template in ("a{}", " A{}")
    ]
    sampled_invoices = [
        row.invoice_no for row in answer("stratified_invoice_sample", *lines).collect()
    ]
    assert len(sampled_invoices) == 2
    stored_df = scratch.read("sampled_lines").select("invoice_no")
    assert_same_rows(
        stored_df,
        [
            (variant,)
            for invoice in sampled_invoices
            for variant in (invoice.lower(), f" {invoice}")
        ],
    )


def test_adjustment_reports_are_stored(answer, scratch):
    answer(
        "adjustment_investigation",
        sale(quantity=-2),
        sale(None, invoice="2", quantity=-3),
        make_cancellation(),
        sale(),
    )
    assert_same_rows(
        scratch.read("report_adjustment_lines").select("invoice_no", "quantity"),
        [("1", -2), ("2", -3)],
    )
    assert_same_rows(
        scratch.read("report_adjustment_reasons"), [(1, "1", 1), (2, "2", 1)]
    )


def test_model_scores_are_stored(answer, scratch):
    lines = sale(on=day(1, 20), quantity=5), sale(on=day(3), quantity=2)
    [product] = answer("product_demand_forecast", *lines).collect()
    assert_same_rows(
        scratch.read("model_scores").drop("scored_at"),
        [
            ("product_demand_forecast", "baseline_error", 3.0),
            (
                "product_demand_forecast",
                "mean_absolute_error",
                abs(2 - product.forecast_units),
            ),
        ],
    )
