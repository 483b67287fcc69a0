"""Tests that independently recompute model accuracy and check for holdout data leakage."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.analysis.lines import build_sales_lines
from tallyhouse.layers.cleaned import build_cleaned_upper
from tallyhouse.models import queries
from tallyhouse.models.cancellation_risk import cancellation_risk_model
from tallyhouse.models.demand import product_demand_forecast
from tallyhouse.models.recommendations import product_recommendations
from tallyhouse.models.repeat_purchase import repeat_purchase_model
from tallyhouse.models.tuning import SEARCH_SPECS, tune
from tallyhouse.session import run_in_parallel
from tests.support.compare import assert_same_rows, select, to_tuples
from tests.support.inputs import StagedLine, frame, write_tables

KNOWN_KEYS_FILTER = "'UNKNOWN' NOT IN (customer_id, stock_code)"
ALL_MODELS = [
    queries.customer_clusters,
    queries.repeat_purchase_model,
    queries.cancellation_risk_model,
    queries.product_recommendations,
    queries.product_demand_forecast,
]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def subquery_with_age(relation: str, condition: str) -> str:
    return (
        f"(SELECT *, max(day) OVER () - day AS age FROM {relation} WHERE {condition})"
    )


def area_under_roc(rows: list[tuple]) -> float:
    _, labels, probabilities = map(pd.Series, zip(*rows, strict=True))
    num_positives = labels.sum()
    return (probabilities.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(rows) - num_positives
    )


def test_clusters_are_compact(spark, data_dir):
    customers = to_tuples(queries.customer_clusters(spark, data_dir))
    features = np.log1p(np.array([row[1:4] for row in customers], dtype=float))
    features, clusters = (features - features.mean(0)) / features.std(0), np.array(
        [row[4] for row in customers]
    )
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(0) for cluster in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == clusters
    ).mean() >= 0.9
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.4 * (features**2).sum()


def generate_sales_lines(seed: int, day_offsets: range) -> list[StagedLine]:
    rng, lines = random.Random(seed), []
    for days_ago in day_offsets:
        customer_id = str(min(rng.sample(range(90), 2)))
        invoice_prefix = rng.choice(["", "", "", "C" if days_ago else ""])
        invoice_date = datetime(2022, 1, 1) - timedelta(days_ago)
        for product_id in rng.sample(range(16), 3):
            values = (
                f"{invoice_prefix}{days_ago}",
                str(product_id),
                "",
                rng.randint(1, 9),
                invoice_date,
            )
            lines.append(
                StagedLine(
                    100 * days_ago + product_id, *values, customer_id=customer_id
                )
            )
    return lines


@pytest.mark.parametrize(
    ("model", "holdout_days", "outcome"),
    [
        (repeat_purchase_model, 90, "bought_again"),
        (cancellation_risk_model, 120, "was_cancelled"),
        (product_recommendations, 90, ""),
        (product_demand_forecast, 28, "actual_units"),
    ],
)
def test_predictions_ignore_holdout_data(spark, model, holdout_days, outcome):
    base_lines = generate_sales_lines(1, range(500))
    extra_holdout_lines = [
        line._replace(staging_id=-1 - line.staging_id)
        for line in generate_sales_lines(2, range(holdout_days))
    ]

    def predict(lines: list[StagedLine]) -> list[tuple]:
        predictions_df = model(
            build_sales_lines(build_cleaned_upper(frame(spark, lines))).checkpoint()
        ).predictions
        return [
            row
            for row in to_tuples(predictions_df.drop(outcome))
            if not str(row[0]).startswith("-")
        ]

    baseline, with_extra = run_in_parallel(
        spark, predict, [base_lines, base_lines + extra_holdout_lines]
    )
    assert len({row[-1] for row in baseline}) > 5
    assert_same_rows(with_extra, baseline)


@pytest.mark.parametrize("name", SEARCH_SPECS)
def test_hyperparameter_tuning_ignores_holdout_data(spark, name):
    first_param, *other_params = SEARCH_SPECS[name].candidates.items()
    search_spec = replace(
        SEARCH_SPECS[name],
        candidates={
            first_param[0]: first_param[1][:2],
            **{key: values[:1] for key, values in other_params},
        },
    )
    base_lines = generate_sales_lines(1, range(600))
    extra_holdout_lines = [
        line._replace(staging_id=-1 - line.staging_id)
        for line in generate_sales_lines(2, range(search_spec.hidden_days))
    ]

    def compute_trial_scores(lines: list[StagedLine]) -> list[float]:
        return [
            trial.score
            for trial in tune(
                build_sales_lines(build_cleaned_upper(frame(spark, lines))), search_spec
            )
        ]

    baseline, with_extra, with_empty_input = run_in_parallel(
        spark, compute_trial_scores, [base_lines, base_lines + extra_holdout_lines, []]
    )
    assert len(baseline) == 2 and baseline == sorted(
        baseline, reverse=not search_spec.lower_is_better
    )
    assert with_extra == pytest.approx(baseline) and with_empty_input == []


def test_models_handle_missing_history_and_edge_cases(spark, odd_tables, tmp_path):
    single_line_dir = write_tables(tmp_path, {"staging_lines": [StagedLine(1)]})
    runs = [
        (model, input_dir)
        for input_dir in (single_line_dir, odd_tables)
        for model in ALL_MODELS
    ]
    results = run_in_parallel(spark, lambda run: to_tuples(run[0](spark, run[1])), runs)
    assert [len(rows) for rows in results[:5]] == [1, 0, 0, 0, 0]
    assert all(
        rows and all(np.isfinite(row[-1]) for row in rows) for rows in results[5:]
    )
