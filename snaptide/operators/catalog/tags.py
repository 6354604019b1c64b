"""Tag reach and co-occurrence metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from snaptide.functions.titles import parse_tags
from snaptide.operators.catalog.daily import get_latest_readings
from snaptide.operators.common.groups import join_summary
from snaptide.workspace import materialize

# Longer tag lists are split into slices of this size to spread the counting across tasks.
TAGS_PER_SLICE = 64


def compute_tag_reach(snapshots: DataFrame) -> DataFrame:
    """Aggregate titles, channels and views per tag from the latest readings, with the top co-occurring tag as ``partner``."""
    title_tags = materialize(
        get_latest_readings(snapshots, "view_counts", "tags").select(
            "channel_id",
            coalesce("view_counts", lit(0)).alias("views"),
            parse_tags(col("tags")).alias("tags"),
        )
    )
    reach = (
        title_tags.select("channel_id", "views", explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("titles"),
            count_distinct("channel_id").alias("channels"),
            F.sum("views").alias("total_views"),
        )
    )
    return reach.join(find_top_cooccurring_tags(title_tags), "tag", "left").fillna(
        {"partner_titles": 0}
    )


def find_top_cooccurring_tags(
    title_tags: DataFrame, slice_size: int = TAGS_PER_SLICE
) -> DataFrame:
    """Find each tag's most frequent co-occurring tag in the sorted ``tags`` arrays. Ties go to the smallest tag.

    The result is exact and needs no self-join of videos. Identical lists are deduplicated and weighted by
    their count. A tag that occurs in only one distinct list co-occurs equally with all of that list's tags, so it
    needs no counting. Pairs are counted only between recurring tags within the same list.
    """
    tag_lists = (
        title_tags.filter(size("tags") > 1)
        .groupBy("tags")
        .agg(count("*").alias("titles"))
    )
    exploded_tags = tag_lists.withColumn(
        "list_id", unhex(sha2(to_json("tags"), 256))
    ).select(
        "list_id",
        "titles",
        F.slice("tags", 1, 2).alias("least"),
        explode("tags").alias("tag"),
    )
    tag, smallest_tags = col("tag"), col("least")

    # A list's title count is a lower bound on each tag's co-occurrence with the smallest other tag in that list.
    smallest_other_tag = when(tag == smallest_tags[0], smallest_tags[1]).otherwise(
        smallest_tags[0]
    )
    lower_bounds = exploded_tags.select(
        "tag", smallest_other_tag.alias("partner"), "titles"
    )

    recurring_tags = exploded_tags.groupBy("tag").count().filter(col("count") > 1)
    tag_slices = (
        join_summary(exploded_tags, recurring_tags, ["tag"], "left_semi")
        .groupBy("list_id", "titles")
        .agg(sort_array(collect_list("tag")).alias("tags"))
        .withColumn("start", explode(sequence(lit(1), size("tags"), lit(slice_size))))
        .repartition(
            title_tags.sparkSession.sparkContext.defaultParallelism, "list_id", "start"
        )
    )
    pair_counts = (
        tag_slices.select(
            "titles",
            "tags",
            explode(F.slice("tags", col("start"), slice_size)).alias("tag"),
        )
        .select("titles", "tag", explode("tags").alias("partner"))
        .filter(tag != col("partner"))
        .groupBy("tag", "partner")
        .agg(F.sum("titles").alias("titles"))
    )
    top_pair = F.min(struct(-col("titles"), "partner"))
    return (
        pair_counts.unionByName(lower_bounds)
        .groupBy("tag")
        .agg(top_pair.partner.alias("partner"), F.max("titles").alias("partner_titles"))
    )
