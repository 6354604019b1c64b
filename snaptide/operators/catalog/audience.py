"""Audience metrics across all channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    dayofmonth,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from snaptide.functions.clock import MICROS_PER_HOUR, to_micros
from snaptide.functions.parsing import is_positive, parse_utc_timestamp
from snaptide.functions.reuse import compute_once
from snaptide.functions.titles import episode_type, guest_name
from snaptide.operators.catalog.daily import (
    TITLE_KEY,
    get_latest_readings,
    get_daily_readings,
)
from snaptide.operators.common.ranks import exact_quantiles, with_descending_rank
from snaptide.operators.common.timeline import with_bounded_window_columns
from snaptide.settings import TitleRules

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def rank_guests(snapshots: DataFrame, rules: TitleRules = TitleRules()) -> DataFrame:
    """Aggregate each title's latest reading by guest and rank guests by total views. Ties share a ``place``."""
    views = _zero_if_null("view_counts")
    per_channel = (
        get_latest_readings(snapshots, "view_counts", "like_counts")
        .withColumn("guest_name", guest_name(col("title"), rules))
        .filter(~col("guest_name").isin(rules.no_guest, ""))
        .groupBy("guest_name", "channel_id")
        .agg(
            count("*").alias("episodes"),
            F.sum(views).alias("views"),
            F.sum(_zero_if_null("like_counts")).alias("likes"),
            F.min(struct(-views, "title")).alias("top"),
        )
    )
    guests = per_channel.groupBy("guest_name").agg(
        F.sum("episodes").alias("episodes"),
        count("*").alias("channels"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        try_divide(F.sum("likes"), F.sum("views")).alias("like_rate"),
        F.min("top").title.alias("top_title"),
    )
    return with_descending_rank(guests, "total_views", "place")


def rollup_episodes(
    snapshots: DataFrame, rules: TitleRules = TitleRules()
) -> DataFrame:
    """Aggregate views, likes and duration by channel and episode type, with subtotals for each and a grand total."""
    channel = col("channel_id")
    kind = col("kind")
    null_key = lit(None).cast("string")
    grains = {
        "channel_type": (channel, kind),
        "channel": (channel, null_key),
        "type": (null_key, kind),
        "total": (null_key, null_key),
    }
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            channel_key.alias("channel_id"),
            type_key.alias("episode_type"),
        )
        for grain, (channel_key, type_key) in grains.items()
    ]
    measures = ("view_counts", "like_counts", "duration")
    expanded = (
        get_latest_readings(snapshots, *measures)
        .withColumn("kind", episode_type(col("title"), rules))
        .select(*measures, inline(array(*grouping_sets)))
    )
    duration = when(is_positive(col("duration")), col("duration"))
    sums = {
        "titles": lit(1),
        "total_views": _zero_if_null("view_counts"),
        "total_likes": _zero_if_null("like_counts"),
        "seconds": duration,
        "timed_titles": duration.isNotNull().cast("int"),
    }
    keys = ["grain", "channel_id", "episode_type"]
    return exact_quantiles(
        expanded, keys, "view_counts", {"median_views": 0.5}, sums
    ).select(
        *keys,
        "titles",
        "total_views",
        "total_likes",
        "median_views",
        try_divide("seconds", "timed_titles").alias("mean_duration"),
    )


def compute_monthly_cadence(snapshots: DataFrame) -> DataFrame:
    """Compute upload frequency and regularity per channel and UTC month.

    Uploads are identified by distinct publish timestamp, so retitled videos count once.
    """
    published = col("published")
    day = published.cast("date")
    publish_dates = snapshots.select("channel_id", "publish_date").distinct()
    uploads = compute_once(
        publish_dates, published=parse_utc_timestamp(col("publish_date"))
    ).filter(published.isNotNull())
    with_previous = with_bounded_window_columns(
        uploads.select("channel_id", published),
        keys=["channel_id"],
        order=["published"],
        block=trunc(day, "week"),
        reach=1,
        columns=lambda window: {"previous": lag(published).over(window)},
    )
    gap_hours = (to_micros(published) - to_micros(col("previous"))) / MICROS_PER_HOUR
    active_days_bitmask = bit_or(
        call_function("shiftleft", lit(1), dayofmonth(day) - 1)
    )
    weekday_counts = array(
        *(count_if(F.weekday(day) == weekday) for weekday in range(7))
    )
    return with_previous.groupBy(
        "channel_id", trunc(day, "month").alias("publish_month")
    ).agg(
        count("*").alias("uploads"),
        bit_count(active_days_bitmask).cast("bigint").alias("active_days"),
        avg(gap_hours).alias("mean_gap_hours"),
        F.max(gap_hours).alias("max_gap_hours"),
        array_position(weekday_counts, array_max(weekday_counts))
        .cast("int")
        .alias("top_weekday"),
    )


def estimate_view_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 view counts per day and category."""
    quantiles = percentile_approx("view_counts", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        get_daily_readings(snapshots, "view_counts", "category")
        .filter(col("view_counts").isNotNull())
        .groupBy("extraction_date", "category")
        .agg(
            count("*").alias("titles"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
            F.max("view_counts").alias("max_views"),
        )
    )


def title_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the titles for each day and category."""
    sketch = hll_sketch_agg(xxhash64(*TITLE_KEY), _SKETCH_BITS)
    return (
        snapshots.filter(col("title").isNotNull())
        .groupBy("extraction_date", "category")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct title counts per category by day, by week (starting Monday) and overall."""
    day = col("extraction_date")
    periods = create_map(
        lit("day"),
        day,
        lit("week"),
        trunc(day, "week"),
        lit("all"),
        lit(None).cast("date"),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_titles"),
        )
    )


def _zero_if_null(col_name: str) -> Column:
    return coalesce(col_name, lit(0))
