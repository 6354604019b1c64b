"""Audit and repair operations for a stored cumulative table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    try_element_at,
    when,
)

from snaptide.functions.history import (
    append_entry,
    make_history_entry,
    make_tombstone_entry,
)
from snaptide.functions.titles import LABEL_COLUMNS, derive_title_labels
from snaptide.operators.catalog.daily import TITLE_KEY
from snaptide.operators.common.groups import join_summary
from snaptide.settings import TitleRules


def audit_state(state: DataFrame) -> DataFrame:
    """Count duplicate rows and corrupt histories per channel and run date.

    ``unordered_history`` counts histories whose dates are not strictly ascending, and ``wrong_tail`` those
    that do not end on the row's own ``extraction_date``. A merge would propagate all of these errors.
    """
    history_dates = col("video_stats.extraction_date")
    non_null_dates = array_compact(history_dates)
    has_history = coalesce(array_size(history_dates), lit(0)) > 0
    checks = {
        "null_titles": col("title").isNull(),
        "vanished_rows": col("extraction_date").isNull(),
        "no_history": ~has_history,
        "unordered_history": has_history
        & (non_null_dates != sort_array(array_distinct(non_null_dates))),
        "wrong_tail": has_history
        & ~try_element_at(history_dates, lit(-1)).eqNullSafe(col("extraction_date")),
    }
    per_title = state.groupBy(*TITLE_KEY, "run_date").agg(
        count("*").alias("copies"),
        *(count_if(check).alias(name) for name, check in checks.items()),
    )
    duplicate_count = when(col("title").isNotNull(), col("copies") - 1).otherwise(0)
    max_error_count = greatest(
        "surplus_rows", "no_history", "unordered_history", "wrong_tail"
    )
    return (
        per_title.groupBy("channel_id", "run_date")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(duplicate_count).alias("surplus_rows"),
            *(F.sum(name).alias(name) for name in checks),
        )
        .withColumn("healthy", max_error_count == 0)
    )


def unnest_history(state: DataFrame) -> DataFrame:
    """Explode histories into one row of metrics per title and day, keeping the latest run's entry among duplicates."""
    entries = state.filter(col("title").isNotNull()).select(
        *TITLE_KEY, "run_date", inline("video_stats")
    )
    latest_entry = F.max(struct("run_date", "view_count", "like_count"))
    return (
        entries.filter(col("extraction_date").isNotNull())
        .groupBy(*TITLE_KEY, col("extraction_date").alias("stat_date"))
        .agg(latest_entry.alias("newest"), count("*").alias("stored_copies"))
        .select(
            *TITLE_KEY,
            "stat_date",
            "newest.view_count",
            "newest.like_count",
            "stored_copies",
        )
    )


def repair_state(state: DataFrame) -> DataFrame:
    """Deduplicate rows that differ at most in their histories, merging those into one entry per date, oldest first.

    ``copies`` counts the merged rows. For each date, the entry with the highest counts is kept. A row with no
    dated entries is backfilled from its title's other runs up to its own run date and flagged ``restored``, or
    gets a null history if there is nothing to backfill. Counts are never imputed.
    """
    keys = [name for name in state.columns if name != "video_stats"]
    entry_date = col("entry.extraction_date")
    merged = (
        state.select(*keys, posexplode_outer("video_stats").alias("position", "entry"))
        .groupBy(*keys, entry_date.alias("day"))
        .agg(
            F.max(when(entry_date.isNotNull(), col("entry"))).alias("entry"),
            count_if(coalesce("position", lit(0)) == 0).alias("copies"),
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("entry")).alias("own"),
            F.sum("copies").alias("copies"),
        )
    )

    def is_empty(entries: Column) -> Column:
        return coalesce(array_size(entries), lit(0)) == 0

    titles_to_backfill = (
        state.filter(is_empty(array_compact("video_stats.extraction_date")))
        .select(*TITLE_KEY)
        .distinct()
    )
    entry = make_history_entry(col("stat_date"), col("view_count"), col("like_count"))
    history_by_title = unnest_history(
        join_summary(state, titles_to_backfill, TITLE_KEY, "left_semi")
    ).groupBy(*TITLE_KEY)
    backfill_entries = F.filter("known", lambda x: x.extraction_date <= col("run_date"))
    own_entries = col("own")
    entries = col("entries")
    final_history = when(
        col("extraction_date").isNull(), append_entry(entries, make_tombstone_entry())
    ).otherwise(entries)
    return (
        join_summary(
            merged,
            history_by_title.agg(sort_array(collect_list(entry)).alias("known")),
            TITLE_KEY,
            "left",
        )
        .withColumn(
            "entries",
            when(is_empty(own_entries), backfill_entries).otherwise(own_entries),
        )
        .select(
            *keys,
            when(~is_empty(entries), final_history).alias("video_stats"),
            "copies",
            (is_empty(own_entries) & ~is_empty(entries)).alias("restored"),
        )
    )


def relabel(state: DataFrame, rules: TitleRules = TitleRules()) -> DataFrame:
    """Recompute labels from ``rules``, keeping the previous values as ``old_...`` and flagging ``changed`` rows."""
    changed = greatest(
        *(~col(name).eqNullSafe(col(f"old_{name}")) for name in LABEL_COLUMNS)
    )
    return (
        state.withColumns({f"old_{name}": col(name) for name in LABEL_COLUMNS})
        .withColumns(derive_title_labels(col("title"), rules))
        .withColumn("changed", changed)
    )
