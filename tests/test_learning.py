"""Tests for model accuracy on held-out data and for data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sqrt, to_date, when

from snaptide import schemas
from snaptide.learning.categories import accuracy, suggest_categories
from snaptide.learning.sessions import (
    SHAPE_COLUMNS,
    summarize_clusters,
    cluster_sessions,
)
from snaptide.learning.view_gains import forecast_gains, evaluate_gain_forecasts
from snaptide.learning.volatility import forecast_volatility, volatility_errors
from snaptide.sources.datasets import load
from snaptide.sources.snapshots import filter_dated_rows
from tests.support import QUERIES, assert_same_rows, create_df, run_reference_sql


@pytest.fixture
def snapshots(spark, data_dir):
    return filter_dated_rows(load(spark, str(data_dir), "snapshot_rows"))


@pytest.fixture
def ticks(spark, data_dir):
    return load(spark, str(data_dir), "ticks")


def test_gain_forecast_halves_baseline_error_without_leakage(snapshots, data_dir):
    cutoff = date(2025, 1, 24)
    target_date = date(2025, 1, 31)
    forecasts_df = forecast_gains(snapshots, cutoff)
    errors = evaluate_gain_forecasts(forecasts_df).first()
    assert errors.model_error <= errors.constant_error / 2

    views = {row[:3]: row[3] for row in run_reference_sql(data_dir, "daily_view_gains")}
    expected = [
        (
            *title_key,
            view_count,
            (
                views[*title_key, target_date] - view_count
                if (*title_key, target_date) in views
                else None
            ),
        )
        for (*title_key, day), view_count in views.items()
        if day == cutoff
    ]
    assert_same_rows(forecasts_df.drop("predicted_gain", "trained"), expected)
    past_only_forecasts_df = forecast_gains(
        snapshots.filter(col("extraction_date") <= cutoff), cutoff
    )
    assert_same_rows(
        past_only_forecasts_df.drop("actual_gain"), forecasts_df.drop("actual_gain")
    )


@pytest.mark.parametrize(("days", "trained"), [((17, 24), True), ((23, 24), False)])
def test_gain_forecast_trains_on_one_example_and_reports_untrained_with_none(
    spark, days, trained
):
    rows = [
        ("c", f"video_data_2025-01-{day}.csv", "A", *[None] * 4, 100 * day, 1)
        for day in days
    ]
    forecasts_df = forecast_gains(
        filter_dated_rows(create_df(spark, schemas.SNAPSHOT_ROWS, rows)),
        date(2025, 1, 24),
    )
    assert evaluate_gain_forecasts(forecasts_df).first().trained is trained
    assert forecasts_df.first().predicted_gain == pytest.approx(700)


def test_category_classifier_beats_majority_baseline_without_label_leakage(snapshots):
    is_holdout = col("publish_date").startswith("2025")
    suggestions_df = suggest_categories(snapshots, is_holdout)
    metrics = accuracy(suggestions_df).first()
    assert metrics.accuracy >= metrics.commonest_share + 0.25

    masked_df = snapshots.withColumn(
        "category", when(is_holdout, "hidden").otherwise(col("category"))
    )
    assert_same_rows(
        suggest_categories(masked_df, is_holdout).drop("category"),
        suggestions_df.drop("category"),
    )


def test_no_category_is_suggested_without_training_data(snapshots):
    assert_same_rows(
        suggest_categories(snapshots, lit(True))
        .select("predicted_category")
        .distinct(),
        [(None,)],
    )


def test_sessions_form_five_compact_clusters(ticks, data_dir):
    sessions_df = cluster_sessions(ticks)
    closes = {}
    for symbol, minute, *_, close, _ in sorted(
        run_reference_sql(data_dir, "stream_minute_bars")
    ):
        closes.setdefault((symbol, minute.date()), []).append(close)

    def compute_shape_features(prices):
        quarter_closes = [
            prices[math.ceil(quarter * len(prices) / 4) - 1] for quarter in (1, 2, 3, 4)
        ]
        return [
            (close - prices[0]) / (max(prices) - min(prices))
            for close in quarter_closes
        ]

    expected = [
        (*key, *compute_shape_features(prices))
        for key, prices in closes.items()
        if len(prices) >= 20 and min(prices) < max(prices)
    ]
    assert_same_rows(sessions_df.drop("cluster_no"), expected)

    session_matrix = np.array(
        sessions_df.select("cluster_no", *SHAPE_COLUMNS).collect()
    )
    cluster_ids = session_matrix[:, 0].astype(int)
    features = session_matrix[:, 1:]
    centroids = np.array(
        summarize_clusters(sessions_df)
        .orderBy("cluster_no")
        .select(*SHAPE_COLUMNS)
        .collect()
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) == set(range(5))
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_volatility_forecast_explains_variance_without_same_day_leakage(ticks):
    cutoff = date(2025, 2, 3)
    forecasts_df = forecast_volatility(ticks, cutoff)
    errors = volatility_errors(forecasts_df).first()
    assert errors.model_error <= 0.7 * errors.variance
    assert errors.model_error < errors.previous_day_error

    dampened_value = when(to_date("datetime") >= cutoff, sqrt("value")).otherwise(
        col("value")
    )
    cutoff_day_dfs = [
        df.filter(col("trade_date") == cutoff).select("symbol", "predicted_vol")
        for df in (
            forecasts_df,
            forecast_volatility(ticks.withColumn("value", dampened_value), cutoff),
        )
    ]
    assert not cutoff_day_dfs[0].isEmpty()
    assert_same_rows(*cutoff_day_dfs)


def test_models_return_valid_predictions_on_edge_case_data(spark, awkward_dir):
    snapshots_df = filter_dated_rows(load(spark, str(awkward_dir), "snapshot_rows"))
    predicted_gains = np.array(
        forecast_gains(snapshots_df, date(2025, 1, 15), 3)
        .select("predicted_gain")
        .collect()
    )
    volatility_df = forecast_volatility(
        load(spark, str(awkward_dir), "ticks"), date(2025, 1, 14), min_returns=2
    )
    predicted_vols = np.array(volatility_df.select("predicted_vol").collect())
    assert (
        predicted_gains.size
        and np.isfinite(predicted_gains).all()
        and (predicted_gains >= 0).all()
    )
    assert (
        predicted_vols.size
        and np.isfinite(predicted_vols).all()
        and (predicted_vols > 0).all()
    )
    assert (
        QUERIES["category_classifier"](spark, str(awkward_dir))
        .filter("predicted_category IS NULL")
        .isEmpty()
    )
    assert (
        QUERIES["session_clusters"](spark, str(awkward_dir))
        .filter("cluster_no NOT BETWEEN 0 AND 4")
        .isEmpty()
    )
