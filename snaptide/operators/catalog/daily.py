"""Deduplicate snapshots to one row per title and day, and detect title changes between snapshots.

Snapshots have no video id, so the exact title is the key. These operators expect rows with a non-null
``extraction_date``. After deduplication, a window partitioned by title is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    translate,
    when,
)

from snaptide.operators.common.groups import first_per_group

TITLE_KEY = ["channel_id", "title"]
CHANNEL_DAY_KEY = ["channel_id", "extraction_date"]
TITLE_DAY_KEY = ["channel_id", "title", "extraction_date"]

# Tie-breakers for duplicates with the same publish date, in priority order. The highest value is kept.
TIE_BREAKERS = ("view_counts", "like_counts", "duration", "tags", "category")

STAGING_COLUMN_MAP = {
    "duration": "duration_in_seconds",
    "view_counts": "view_count",
    "like_counts": "like_count",
}

_HEX_DIGITS = "0123456789ABCDEF"


def count_rows_per_file(snapshots: DataFrame) -> DataFrame:
    """Return the ``row_count`` per channel and file."""
    return snapshots.groupBy("channel_id", "file_name").agg(
        count("*").alias("row_count")
    )


def to_staging(snapshots: DataFrame) -> DataFrame:
    """Rename snapshot columns to match the staging schema, and drop tags, category and file name."""
    return snapshots.withColumnsRenamed(STAGING_COLUMN_MAP).drop(
        "tags", "category", "file_name"
    )


def dedup_order(tie_breakers: Sequence[str]) -> list[Column]:
    """Return the deduplication sort order: ``publish_date`` ascending, then ``tie_breakers`` descending, nulls last."""
    return [
        asc_nulls_last("publish_date"),
        *(desc_nulls_last(name) for name in tie_breakers),
    ]


def deduplicate_with_counts(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per title and day, with the original row count in ``copies``."""
    # Inverting a string's hex digits reverses its sort order, so a single max() can select the whole row.
    inverted_publish_date = concat(
        translate(F.hex("publish_date"), _HEX_DIGITS, _HEX_DIGITS[::-1]), lit("~")
    )
    top_row = F.max(
        struct(inverted_publish_date.alias("earliness"), *TIE_BREAKERS, "publish_date")
    )
    return (
        snapshots.groupBy(*TITLE_DAY_KEY)
        .agg(top_row.alias("winner"), count("*").alias("copies"))
        .select(*TITLE_DAY_KEY, "winner.*", "copies")
        .drop("earliness")
    )


def get_daily_readings(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return one deduplicated row per non-null title and day, with ``publish_date`` and the given ``fields``."""
    return _deduplicate_readings(snapshots, TITLE_DAY_KEY, [], fields)


def get_latest_readings(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Like ``get_daily_readings``, but return only each title's latest day."""
    return _deduplicate_readings(
        snapshots, TITLE_KEY, [desc("extraction_date")], fields
    )


def get_readings_with_views(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return the daily readings with a positive view count. Zero means that the API omitted the count."""
    return get_daily_readings(snapshots, "view_counts", *fields).filter(
        col("view_counts") > 0
    )


def title_window() -> WindowSpec:
    """Return a window partitioned by channel and title, and ordered by ``extraction_date``."""
    return Window.partitionBy(*TITLE_KEY).orderBy("extraction_date")


def build_run_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each channel's distinct extraction dates, with ``run_no``, ``previous_date`` and ``next_date``."""
    channel_window = Window.partitionBy("channel_id").orderBy("extraction_date")
    return (
        snapshots.select(*CHANNEL_DAY_KEY)
        .distinct()
        .withColumns(
            {
                "run_no": row_number().over(channel_window),
                "previous_date": lag("extraction_date").over(channel_window),
                "next_date": lead("extraction_date").over(channel_window),
            }
        )
    )


def get_start_dates(snapshots: DataFrame) -> DataFrame:
    """Return each channel's earliest extraction date as the ``start_date`` for a rebuild."""
    return snapshots.groupBy("channel_id").agg(
        F.min("extraction_date").alias("start_date")
    )


def add_presence_flags(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the run calendar to ``daily`` (one row per title and day) and add two presence flags.

    ``continues`` is true if the title was in its channel's previous run, and ``vanishes`` is true if a next
    run exists without the title. Days missed by the whole channel do not count as absences. A null title
    never continues.
    """

    def is_present_on(adjacent_date: Column, run_date_col: str) -> Column:
        return coalesce(
            col("title").isNotNull()
            & (adjacent_date.over(title_window()) == col(run_date_col)),
            lit(False),
        )

    return daily.join(calendar, CHANNEL_DAY_KEY).withColumns(
        {
            "continues": is_present_on(lag("extraction_date"), "previous_date"),
            "vanishes": col("next_date").isNotNull()
            & ~is_present_on(lead("extraction_date"), "next_date"),
        }
    )


def compute_title_changes(snapshots: DataFrame) -> DataFrame:
    """Classify titles as new, continuing or vanished by comparing each snapshot with its channel's previous one.

    This is equivalent to a full outer join of each pair of consecutive snapshots, but covers all days in one pass.
    """

    def make_change_record(
        run_date_col: str, status: Column, previous_date_col: str
    ) -> Column:
        return struct(
            col(run_date_col).alias("run_date"),
            status.alias("status"),
            col(previous_date_col).alias("previous_date"),
        )

    changes = array(
        make_change_record(
            "extraction_date",
            when(col("continues"), "continuing").otherwise("new"),
            "previous_date",
        ),
        make_change_record(
            "next_date", when(col("vanishes"), "vanished"), "extraction_date"
        ),
    )
    return (
        add_presence_flags(
            snapshots.select(*TITLE_DAY_KEY).distinct(), build_run_calendar(snapshots)
        )
        .select(*TITLE_KEY, inline(changes))
        .filter(col("status").isNotNull())
        .select("channel_id", "run_date", "title", "status", "previous_date")
    )


def build_load_calendar(snapshots: DataFrame) -> DataFrame:
    """Return load statistics for every date from each channel's first snapshot to the latest across all channels.

    ``previous_date`` is the date that a merge would build on: the latest earlier date with rows, or the
    previous day if there is none.
    """
    rows_per_title = snapshots.groupBy(*TITLE_DAY_KEY).count()
    loads = rows_per_title.groupBy(*CHANNEL_DAY_KEY).agg(
        F.sum("count").alias("rows"), count("title").alias("titles")
    )
    latest_date = snapshots.agg(F.max("extraction_date")).scalar()

    # Expand each load into a date range that includes any missed days before the next load.
    day = col("extraction_date")
    channel_window = Window.partitionBy("channel_id").orderBy("extraction_date")
    date_ranges = loads.withColumns(
        {
            "run_no": row_number().over(channel_window),
            "built_on": coalesce(lag(day).over(channel_window), date_sub(day, 1)),
            "until": coalesce(date_sub(lead(day).over(channel_window), 1), latest_date),
        }
    )
    is_missed = col("load_date") > day
    return date_ranges.withColumn("load_date", explode(sequence(day, "until"))).select(
        "channel_id",
        "load_date",
        when(is_missed, 0).otherwise(col("rows")).alias("row_count"),
        when(is_missed, 0).otherwise(col("titles")).alias("title_count"),
        is_missed.alias("missed"),
        when(~is_missed, col("run_no")).alias("replay_no"),
        when(is_missed, day).otherwise(col("built_on")).alias("previous_date"),
    )


def _deduplicate_readings(
    snapshots: DataFrame,
    keys: Sequence[str],
    primary_order: Sequence[Column],
    fields: Sequence[str],
) -> DataFrame:
    # Tie-breakers after the last requested field cannot change the result, so omit them to allow column pruning.
    tie_breakers = TIE_BREAKERS[
        : max((TIE_BREAKERS.index(name) + 1 for name in fields), default=0)
    ]
    deduplicated = first_per_group(
        snapshots.filter(col("title").isNotNull()),
        keys,
        [*primary_order, *dedup_order(tie_breakers)],
    )
    return deduplicated.select(*TITLE_DAY_KEY, "publish_date", *fields)
