"""Tests that check analyses against brute-force results, hand-computed cases or error bounds."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analysis import products
from tallyhouse.analysis.lines import build_sales_lines
from tallyhouse.layers.cleaned import build_cleaned
from tallyhouse.quality.gaps import lookalike_members
from tallyhouse.reports.adjustment_notes import adjustment_note_groups
from tests.support.compare import assert_same_rows, select, to_tuples
from tests.support.inputs import StagedLine, frame


@pytest.fixture(params=["sample", "odd"])
def tables(request, data_root, odd_tables):
    """Return a Spark session and the data directory for the sample or adversarial dataset."""
    if request.param == "sample":
        return request.getfixturevalue("spark"), str(data_root / "sf0.01")
    return request.getfixturevalue("large"), odd_tables


def test_price_volume_bridge_decomposes_revenue_change(spark):
    may = datetime(2021, 5, 3)
    june = datetime(2021, 6, 3)
    sales = [
        ("kept", 10, may, 2),
        ("lost", 1, may, 7),
        ("kept", 15, june, 3),
        ("gained", 2, june, 4),
    ]
    lines = [
        StagedLine(
            staging_id,
            stock_code=code,
            quantity=units,
            invoice_date=invoice_date,
            unit_price=Decimal(price),
        )
        for staging_id, (code, units, invoice_date, price) in enumerate(sales)
    ]
    bridge_df = products.price_volume_bridge(
        build_sales_lines(build_cleaned(frame(spark, lines)))
    )
    assert_same_rows(
        bridge_df,
        [
            (date(2021, 5, 1), 0, 0, 0, 27, 0, 27),
            (date(2021, 6, 1), 27, 10, 15, 8, -7, 53),
        ],
    )


def test_lookalike_members_map_to_most_frequent_spelling(any_size):
    countries = ["Côte Verte"] * 3 + [
        "cote verte",
        "Côte\N{NO-BREAK SPACE}Verte\r",
        "Côte Vert",
        None,
    ]
    lines = [
        StagedLine(index, quantity=index, country=country)
        for index, country in enumerate(countries)
    ]
    result_df = lookalike_members(
        build_cleaned(
            frame(any_size, [*lines, StagedLine(9, stock_code="\tA1", country=None)])
        )
    )
    country_variants = [
        ("country", name.upper(), 1, "CÔTE VERTE") for name in countries[3:5]
    ]
    assert_same_rows(result_df, [*country_variants, ("product", "\tA1", 1, "A1")])


def test_classifies_adjustment_notes_by_cause(spark):
    # The misspellings are intentional synthetic test data.
    causes = {
        "Crushed carton in bay 2": "damage",
        "water damgaed": "damage",
        "not locatd": "loss",
        "shelf recount, see log": "recount",
        "label mix-up": "booking error",
        "wrongly booked, check": "booking error",
        "thrown away": "disposal",
        "mother's day county dentist": "other",
        "???": "other",
        None: "no note",
    }
    lines = [
        StagedLine(staging_id, description=note, quantity=-2)
        for staging_id, note in enumerate(causes)
    ]
    groups_df = adjustment_note_groups(build_cleaned(frame(spark, lines))).select(
        "note", "cause", "lost_units"
    )
    assert_same_rows(
        groups_df, [(note and note.upper(), cause, 2) for note, cause in causes.items()]
    )
