"""Analytics and ML queries over the daily snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaptide.learning.categories import accuracy, suggest_categories
from snaptide.learning.view_gains import forecast_gains, evaluate_gain_forecasts
from snaptide.operators.catalog import audience, growth, titles
from snaptide.operators.catalog.guests import resolve_guests
from snaptide.operators.catalog.tags import compute_tag_reach
from snaptide.queries.catalog._inputs import create_empty_store, snapshots
from snaptide.settings import TitleRules
from snaptide.sources.datasets import load
from snaptide.workspace import materialize


def title_classification(
    spark: SparkSession, data_dir: str, rules: TitleRules = TitleRules()
) -> DataFrame:
    """Return the guest name and the three episode flags for each title."""
    return titles.classify_titles(load(spark, data_dir, "snapshot_rows"), rules)


def guest_name(
    spark: SparkSession, data_dir: str, rules: TitleRules = TitleRules()
) -> DataFrame:
    """Extract the guest name from each title using the title rules."""
    return title_classification(spark, data_dir, rules).select(
        "channel_id", "title", "guest_name"
    )


def episode_flags(
    spark: SparkSession, data_dir: str, rules: TitleRules = TitleRules()
) -> DataFrame:
    """Flag whether each title is a main episode, a fight episode or a cartoon."""
    return title_classification(spark, data_dir, rules).drop("guest_name")


def title_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each title's full history, spanning the gaps that reset it in the cumulative table."""
    return titles.build_full_histories(snapshots(spark, data_dir))


def title_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to each title's duration, tags and category as dated versions."""
    return titles.build_attribute_versions(snapshots(spark, data_dir))


def title_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to the original title of the same video."""
    return titles.resolve_title_lineage(snapshots(spark, data_dir))


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's view and like gains between consecutive observations."""
    return growth.compute_view_gains(snapshots(spark, data_dir))


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing titles per day and category."""
    return growth.rank_trending_titles(snapshots(spark, data_dir))


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's daily change in views by new, continuing and removed titles."""
    return growth.decompose_channel_changes(snapshots(spark, data_dir))


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, decreasing or spiking view counts."""
    return growth.detect_view_anomalies(snapshots(spark, data_dir))


def view_curve_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view count quartiles per category over a video's first 30 days."""
    return growth.compute_view_curves(snapshots(spark, data_dir))


def view_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the views of each recently published title and extrapolate to day 90."""
    return growth.fit_power_laws(snapshots(spark, data_dir))


def guest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank guests by episode views across all channels."""
    return audience.rank_guests(snapshots(spark, data_dir))


def guest_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve guest identities, splitting multi-guest episodes and merging truncated or variant names."""
    return resolve_guests(
        load(spark, data_dir, "snapshot_rows"), load(spark, data_dir, "catalog_state")
    )


def guest_credit_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve manually entered credits to guests, merging typos but keeping namesakes on one episode distinct."""
    return resolve_guests(
        load(spark, data_dir, "snapshot_rows"), load(spark, data_dir, "guest_labels")
    )


def episode_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up audience and duration metrics by episode type, per channel and overall."""
    return audience.rollup_episodes(snapshots(spark, data_dir))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's reach and its most frequently co-occurring tag."""
    return compute_tag_reach(snapshots(spark, data_dir))


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upload counts and intervals per channel and month."""
    return audience.compute_monthly_cadence(load(spark, data_dir, "snapshot_rows"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate view count quantiles per day and category."""
    return audience.estimate_view_quantiles(snapshots(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title counts per category by day, week and overall from stored daily sketches."""
    sketch_table = create_empty_store(spark).title_sketches
    sketch_table.replace_partitions(audience.title_sketches(snapshots(spark, data_dir)))
    return audience.distinct_titles(sketch_table.read())


def view_gain_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 24)
) -> DataFrame:
    """Forecast each title's view gain for the week after ``cutoff`` and write error metrics to a report."""
    forecasts = forecast_gains(snapshots(spark, data_dir), cutoff)
    create_empty_store(spark).reports.add_figures(
        "view_gain_errors", evaluate_gain_forecasts(forecasts)
    )
    return forecasts.drop("trained")


def category_classifier(
    spark: SparkSession, data_dir: str, holdout_year: int = 2025
) -> DataFrame:
    """Predict categories for videos published in ``holdout_year``, training on the rest, and report accuracy."""
    is_holdout = col("publish_date").startswith(str(holdout_year))
    predictions = materialize(
        suggest_categories(snapshots(spark, data_dir), is_holdout)
    )
    create_empty_store(spark).reports.add_figures(
        "category_accuracy", accuracy(predictions)
    )
    return predictions
