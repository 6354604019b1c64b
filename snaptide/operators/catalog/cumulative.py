"""The cumulative table: one row per title and ``run_date``, holding the title's history to date.

Labels, publish date and duration are fixed when a title is first seen; only null publish dates and durations
are filled in later. A title that is no longer listed gets one tombstone row with a null ``extraction_date``,
and starts a new history if it reappears. ``merge_day`` builds one day; ``merge_days`` builds many at once.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_position,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    get,
    lead,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from snaptide import schemas
from snaptide.functions.history import (
    append_entry,
    make_history_entry,
    format_history,
    make_tombstone_entry,
)
from snaptide.functions.parsing import nearest_whole, extract_iso_date
from snaptide.functions.titles import LABEL_COLUMNS, derive_title_labels
from snaptide.operators.catalog.daily import (
    CHANNEL_DAY_KEY,
    TITLE_KEY,
    TITLE_DAY_KEY,
    dedup_order,
    build_run_calendar,
)
from snaptide.operators.common.groups import (
    first_per_group,
    join_summary,
    with_row_numbers,
)
from snaptide.settings import TitleRules
from snaptide.workspace import CheckpointScope

COLUMNS = (
    "channel_id",
    "run_date",
    "title",
    "guest_name",
    "publish_date",
    "duration_in_seconds",
    "main_episode",
    "mma_episode",
    "toon_episode",
    "extraction_date",
    "video_stats",
)

_ATTRIBUTES = ("publish_date", "duration_in_seconds")
_TIE_BREAKERS = ("view_count", "like_count", "duration_in_seconds")

# Snapshots with more rows than this are deduplicated in a separate shuffle to limit skew.
_CROWDED_ROWS = 10_000


def build_daily_entries(staging: DataFrame) -> DataFrame:
    """Deduplicate to one row per title and day, convert to the cumulative table's types and add a history ``entry``."""
    return first_per_group(staging, TITLE_DAY_KEY, dedup_order(_TIE_BREAKERS)).select(
        *TITLE_DAY_KEY,
        col("publish_date").alias("publish_text"),
        extract_iso_date(col("publish_date")).alias("publish_date"),
        nearest_whole(col("duration_in_seconds")).alias("duration_in_seconds"),
        make_history_entry(
            col("extraction_date"), col("view_count"), col("like_count")
        ).alias("entry"),
    )


def get_previous_dates(state: DataFrame, run_date: date) -> DataFrame:
    """Return each channel's latest stored ``extraction_date`` before ``run_date``, skipping over missed days."""
    earlier_rows = state.filter(col("extraction_date") < run_date)
    return earlier_rows.groupBy("channel_id").agg(
        F.max("extraction_date").alias("extraction_date")
    )


def merge_day(
    staging: DataFrame,
    previous: DataFrame,
    run_date: date,
    rules: TitleRules = TitleRules(),
) -> DataFrame:
    """Build the cumulative rows for ``run_date`` from that day's staging rows and the same channels' previous day.

    This is a full outer join on title, written as a left join plus an anti join because Spark can split a
    skewed stored title across tasks in a left join but not in a full outer join.
    """
    old, new = col("old"), col("new")
    incoming = build_daily_entries(staging).select(
        *TITLE_KEY, struct(*_ATTRIBUTES, "entry").alias("new")
    )
    stored = previous.select(
        *TITLE_KEY, struct(*_ATTRIBUTES, *LABEL_COLUMNS, "video_stats").alias("old")
    )
    new_titles = incoming.join(
        previous.select(*TITLE_KEY).distinct(), TITLE_KEY, "left_anti"
    )
    joined = stored.join(incoming, TITLE_KEY, "left").unionByName(
        new_titles, allowMissingColumns=True
    )
    is_existing_title = old.isNotNull() & col("title").isNotNull()
    labels = derive_title_labels(col("title"), rules)
    return joined.withColumns(
        {
            **{
                name: when(is_existing_title, old[name]).otherwise(label)
                for name, label in labels.items()
            },
            **{name: coalesce(old[name], new[name]) for name in _ATTRIBUTES},
            "run_date": lit(run_date),
            "extraction_date": new.entry.extraction_date,
            "video_stats": append_entry(
                old.video_stats, coalesce(new.entry, make_tombstone_entry())
            ),
        }
    ).select(*COLUMNS)


def merge_days(
    staging: DataFrame,
    runs: DataFrame,
    previous: DataFrame,
    checkpoints: CheckpointScope,
    rules: TitleRules = TitleRules(),
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge multiple staged days at once, with the same result as merging them sequentially.

    ``runs`` has the ``channel_id`` and ``run_date`` of each staged day. ``previous`` holds the stored rows that
    some of those runs extend, with the run's date in ``next_run``; their histories and labels are carried forward.
    The number of shuffles does not depend on the number of days. ``apply_layout`` may add one more, and runs
    before histories are exploded into daily rows.
    """
    streaks = _build_streaks(staging, _build_merge_calendar(runs, previous)).drop(
        "publish_text"
    )
    streaks = checkpoints.write(_add_resume_dates(streaks, previous))
    return _explode_streaks(
        apply_layout(_extend_stored_rows(streaks, previous, rules)), col("first_day")
    ).select(*COLUMNS)


def build_cumulative(
    staging: DataFrame,
    runs: DataFrame,
    rules: TitleRules = TitleRules(),
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Like ``merge_days``, but for a new table. With no stored rows to extend, it is one job with no checkpoint."""
    calendar = build_run_calendar(runs.withColumnRenamed("run_date", "extraction_date"))
    streaks = apply_layout(_build_streaks(staging, calendar).drop("publish_text"))
    return _explode_streaks(
        _initialize_streaks(streaks, rules), col("first_day")
    ).select(*COLUMNS)


def get_latest_listing(
    staging: DataFrame, rules: TitleRules = TitleRules()
) -> DataFrame:
    """Return each channel's latest day, numbered in ``list_no`` by that day's raw publish date, tombstones last."""
    latest_date = F.max("extraction_date").over(Window.partitionBy("channel_id"))
    streaks = _build_streaks(
        staging, build_run_calendar(staging).withColumn("newest", latest_date), "newest"
    )
    latest_rows = _explode_streaks(_initialize_streaks(streaks, rules), col("newest"))
    is_tombstone = col("extraction_date").isNull()
    order = [
        is_tombstone,
        when(~is_tombstone, col("publish_text")).asc_nulls_last(),
        asc_nulls_last("title"),
    ]
    numbered = with_row_numbers(
        latest_rows.select(*COLUMNS, "publish_text"), ["channel_id"], order, "list_no"
    )
    return numbered.select("channel_id", "list_no", *COLUMNS[1:])


def with_history_text(cumulative: DataFrame) -> DataFrame:
    """Replace the ``video_stats`` array with a human-readable ``history`` string."""
    return cumulative.withColumn("history", format_history(col("video_stats"))).drop(
        "video_stats"
    )


def _build_merge_calendar(runs: DataFrame, previous: DataFrame) -> DataFrame:
    """Build a run calendar in which two runs are not consecutive if a stored day lies between them."""
    date_col = "extraction_date"
    channel_window = Window.partitionBy("channel_id").orderBy("extraction_date")
    stored_dates = previous.groupBy("channel_id", col("next_run").alias("run")).agg(
        F.max(date_col).alias("stored_day")
    )
    follows_stored_day = coalesce(col("stored_day") > col("previous_date"), lit(False))
    return (
        build_run_calendar(runs.withColumnRenamed("run_date", date_col))
        .join(stored_dates.withColumnRenamed("run", date_col), CHANNEL_DAY_KEY, "left")
        .select(
            *CHANNEL_DAY_KEY,
            (col("run_no") + count_if(follows_stored_day).over(channel_window)).alias(
                "run_no"
            ),
            when(
                ~lead(follows_stored_day).over(channel_window), col("next_date")
            ).alias("next_date"),
        )
    )


def _build_streaks(
    staging: DataFrame, calendar: DataFrame, *channel_cols: str
) -> DataFrame:
    """Return one row per title and streak of consecutive channel runs, with the daily values in ``days``.

    Titles are collapsed to one row each before the calendar join, which shuffles far less data than one row
    per title and day.
    """
    days, runs, starts, start, end = map(
        col, ("days", "runs", "starts", "start", "end")
    )
    run_struct = struct("extraction_date", "run_no", "next_date")
    channel_calendars = (
        calendar.groupBy("channel_id", *channel_cols)
        .agg(sort_array(collect_list(run_struct)).alias("calendar"))
        .withColumn("dates", col("calendar.extraction_date"))
    )

    def lookup_run(day: Column) -> Column:
        return element_at(
            "calendar", array_position("dates", day.entry.extraction_date).cast("int")
        )

    def index_if_streak_start(run: Column, index: Column) -> Column:
        is_consecutive = col("title").isNotNull() & get(
            runs, index - 1
        ).run_no.eqNullSafe(run.run_no - 1)
        return when(~is_consecutive, index)

    titles = join_summary(
        _collect_title_days(staging), channel_calendars, ["channel_id"]
    )
    return (
        titles.select(
            *TITLE_KEY,
            *channel_cols,
            "publish_text",
            days,
            transform(days, lookup_run).alias("runs"),
        )
        .withColumn("starts", array_compact(transform(runs, index_if_streak_start)))
        .select("*", posexplode_outer(starts).alias("stretch", "start"))
        .withColumn("end", coalesce(get(starts, col("stretch") + 1), size(days)))
        .select(
            *TITLE_KEY,
            *channel_cols,
            days[start].entry.extraction_date.alias("first_day"),
            F.slice(days, start + 1, end - start).alias("days"),
            "publish_text",
            runs[end - 1].next_date.alias("vanished_on"),
        )
    )


def _collect_title_days(staging: DataFrame) -> DataFrame:
    """Return one row per title, with its ``days`` sorted by date and its latest ``publish_text``.

    A single shuffle by title serves both the daily deduplication and the aggregation. Only large snapshots are
    deduplicated first in a separate shuffle, so that a heavily duplicated title cannot overload one task.
    """
    dated_rows = staging.filter(col("extraction_date").isNotNull()).select(
        *TITLE_DAY_KEY, "publish_date", *_TIE_BREAKERS
    )
    large_snapshots = broadcast(
        dated_rows.groupBy(*CHANNEL_DAY_KEY)
        .count()
        .filter(col("count") > _CROWDED_ROWS)
        .drop("count")
    )
    deduplicated = first_per_group(
        dated_rows.join(large_snapshots, CHANNEL_DAY_KEY, "left_semi"),
        TITLE_DAY_KEY,
        dedup_order(_TIE_BREAKERS),
    )
    combined = (
        dated_rows.join(large_snapshots, CHANNEL_DAY_KEY, "left_anti")
        .unionByName(deduplicated)
        .repartition(*TITLE_KEY)
    )
    return (
        build_daily_entries(combined)
        .groupBy(*TITLE_KEY)
        .agg(
            sort_array(collect_list(struct("entry", *_ATTRIBUTES))).alias("days"),
            max_by("publish_text", "extraction_date").alias("publish_text"),
        )
    )


def _initialize_streaks(streaks: DataFrame, rules: TitleRules) -> DataFrame:
    """Initialise streaks that have no stored state: derive labels from ``rules`` and set attributes and history to null."""
    null_columns = {name: lit(None) for name in _ATTRIBUTES} | {
        "video_stats": lit(None).cast(schemas.HISTORY)
    }
    return streaks.withColumns(derive_title_labels(col("title"), rules) | null_columns)


def _add_resume_dates(streaks: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``resumed_on``: the dates of the runs that extend a stored row of the same title."""
    resume_dates = previous.groupBy(*TITLE_KEY).agg(
        collect_set("next_run").alias("resumed_on")
    )
    return streaks.join(resume_dates, TITLE_KEY, "left").withColumn(
        "resumed_on", coalesce("resumed_on", array())
    )


def _extend_stored_rows(
    streaks: DataFrame, previous: DataFrame, rules: TitleRules
) -> DataFrame:
    """Extend each stored row with its title's days from ``next_run`` onward, if any. Initialise other streaks as new."""
    next_run, days = col("next_run"), col("days")
    streak_tails = streaks.withColumn(
        "next_run", explode(array_intersect("resumed_on", days.entry.extraction_date))
    )
    streak_tails = streak_tails.withColumn(
        "days", F.filter(days, lambda day: day.entry.extraction_date >= next_run)
    )

    # A null title never counts as an existing title, so its labels are recomputed rather than carried forward.
    labels = derive_title_labels(col("title"), rules)
    extended = previous.join(streak_tails, [*TITLE_KEY, "next_run"], "left").select(
        *TITLE_KEY,
        *(
            when(col("title").isNull(), label).otherwise(col(name)).alias(name)
            for name, label in labels.items()
        ),
        *_ATTRIBUTES,
        "video_stats",
        next_run.alias("first_day"),
        coalesce(days, array()).alias("days"),
        when(days.isNull(), next_run)
        .otherwise(col("vanished_on"))
        .alias("vanished_on"),
    )
    new_streaks = _initialize_streaks(
        streaks.filter(~array_contains("resumed_on", col("first_day"))), rules
    )
    return extended.unionByName(new_streaks.select(*extended.columns))


def _explode_streaks(streaks: DataFrame, start_date: Column) -> DataFrame:
    """Explode streaks into daily cumulative rows from ``start_date`` onward, with a tombstone row on ``vanished_on``."""
    days = col("days")
    history = col("history")
    run_date = col("run_date")

    def first_non_null_day(name: str) -> Column:
        return get(F.filter(days, lambda day: day[name].isNotNull()), 0)

    def value_as_of_run_date(name: str) -> Column:
        first = col(f"first_{name}")
        return coalesce(
            name, when(first.entry.extraction_date <= run_date, first[name])
        )

    stored_history = coalesce("video_stats", array())
    return (
        streaks.withColumns(
            {f"first_{name}": first_non_null_day(name) for name in _ATTRIBUTES}
        )
        .withColumn(
            "run_dates", array_append(days.entry.extraction_date, col("vanished_on"))
        )
        .withColumn("history", append_entry(days.entry, make_tombstone_entry()))
        .select("*", posexplode_outer("run_dates").alias("position", "run_date"))
        .filter(run_date >= start_date)
        .withColumns(
            {
                **{name: value_as_of_run_date(name) for name in _ATTRIBUTES},
                "extraction_date": history[col("position")].extraction_date,
                "video_stats": concat(
                    stored_history, F.slice(history, 1, col("position") + 1)
                ),
            }
        )
    )
