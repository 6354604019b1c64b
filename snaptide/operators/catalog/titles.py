"""Title tracking across snapshots: labels, history, attribute changes and renames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from snaptide.functions.history import make_history_entry, format_history
from snaptide.functions.titles import derive_title_labels
from snaptide.operators.catalog.daily import (
    TITLE_KEY,
    title_window,
    get_daily_readings,
    build_run_calendar,
    add_presence_flags,
)
from snaptide.operators.common.graphs import find_connected_components
from snaptide.operators.common.groups import join_summary
from snaptide.settings import TitleRules
from snaptide.workspace import materialize

_TRACKED_ATTRIBUTES = ("duration", "tags", "category")


def classify_titles(
    snapshots: DataFrame, rules: TitleRules = TitleRules()
) -> DataFrame:
    """Return each channel's distinct titles with their guest and episode flags."""
    return (
        snapshots.select(*TITLE_KEY)
        .distinct()
        .withColumns(derive_title_labels(col("title"), rules))
    )


def build_full_histories(snapshots: DataFrame) -> DataFrame:
    """Build one complete history per title, counting reappearances after a gap as ``comebacks``."""
    day = col("extraction_date")
    entries = sort_array(
        collect_list(make_history_entry(day, col("view_counts"), col("like_counts")))
    )
    return (
        add_presence_flags(
            get_daily_readings(snapshots, "view_counts", "like_counts"),
            build_run_calendar(snapshots),
        )
        .groupBy(*TITLE_KEY)
        .agg(
            F.min(day).alias("first_seen"),
            F.max(day).alias("last_seen"),
            count("*").alias("days_seen"),
            (count_if(~col("continues")) - 1).alias("comebacks"),
            bool_or(col("next_date").isNull()).alias("still_listed"),
            format_history(entries).alias("history"),
        )
    )


def build_attribute_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each title's duration, tags and category. ``valid_to`` is exclusive.

    Nulls are missing data rather than changes, so they are forward-filled from the title's last known value.
    """
    cumulative_window = title_window().rowsBetween(Window.unboundedPreceding, 0)
    attributes = struct(*_TRACKED_ATTRIBUTES)
    return (
        get_daily_readings(snapshots, *_TRACKED_ATTRIBUTES)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(cumulative_window)
                for name in _TRACKED_ATTRIBUTES
            }
        )
        .withColumn(
            "is_edit", ~attributes.eqNullSafe(lag(attributes).over(title_window()))
        )
        .filter("is_edit")
        .select(
            *TITLE_KEY,
            row_number().over(title_window()).alias("version_no"),
            col("extraction_date").alias("valid_from"),
            lead("extraction_date").over(title_window()).alias("valid_to"),
            *_TRACKED_ATTRIBUTES,
        )
    )


def resolve_title_lineage(snapshots: DataFrame) -> DataFrame:
    """Map each title to its video's oldest title (``root_title``) and number of titles (``lineage_size``).

    A title that disappears is treated as renamed to any title that appears in the same run with the same
    publish timestamp. These links are undirected and followed transitively.
    """
    titles = materialize(_get_title_transitions(snapshots))
    node = struct("first_seen", "title")
    transition_keys = ["channel_id", "run_date", "publish_date"]
    transitions = titles.select("channel_id", node.alias("source"), inline("handovers"))

    # Linking every title in a rename to the oldest one yields the same components as linking every pair.
    rename_targets = (
        transitions.groupBy(*transition_keys)
        .agg(
            F.min("source").alias("target"),
            (F.min("leaves") != F.max("leaves")).alias("is_renaming"),
        )
        .filter("is_renaming")
    )
    components = find_connected_components(
        join_summary(transitions, rename_targets, transition_keys), ["channel_id"]
    )

    renamed = components.select(
        "channel_id", "node.title", col("root.title").alias("root_title")
    )
    lineage_sizes = renamed.groupBy("channel_id", "root_title").agg(
        (count("*") + 1).alias("lineage_size")
    )
    return (
        titles.join(renamed, TITLE_KEY, "left")
        .withColumn("root_title", coalesce("root_title", "title"))
        .transform(join_summary, lineage_sizes, ["channel_id", "root_title"], "left")
        .select(
            *TITLE_KEY,
            "first_seen",
            "root_title",
            coalesce("lineage_size", lit(1)).alias("lineage_size"),
        )
    )


def _get_title_transitions(snapshots: DataFrame) -> DataFrame:
    """Return each title with its ``first_seen`` date and the runs in which it appeared or disappeared."""

    def collect_transitions(
        condition: Column, run_date_col: str, is_removal: bool
    ) -> Column:
        event = struct(
            col(run_date_col).alias("run_date"),
            "publish_date",
            lit(is_removal).alias("leaves"),
        )
        return collect_list(when(condition & col("publish_date").endswith("Z"), event))

    additions = collect_transitions(
        col("previous_date").isNotNull() & ~col("continues"), "extraction_date", False
    )
    removals = collect_transitions(col("vanishes"), "next_date", True)
    return (
        add_presence_flags(
            get_daily_readings(snapshots),
            build_run_calendar(snapshots.filter(col("title").isNotNull())),
        )
        .groupBy(*TITLE_KEY)
        .agg(
            F.min("extraction_date").alias("first_seen"),
            concat(additions, removals).alias("handovers"),
        )
    )
