"""Exact prefix filtering to find candidate pairs of similar sets that are not yet in the same group.

Each set's elements are ordered by ascending frequency. Two similar sets must share an element in a short prefix,
because their whole overlap lies at or after their first common element (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). Very frequent elements sort last, so they generate no candidates.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, explode, row_number, struct

from snaptide.operators.common.groups import join_summary
from snaptide.workspace import CheckpointScope

_PARITY_WORDS = 16


def parities(elements: np.ndarray) -> np.ndarray:
    """Compute a set's parity bitmap, where a bit is set if an odd number of the set's hashes map to it.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * _PARITY_WORDS
    return np.packbits(np.bincount(elements % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )


def find_candidate_pairs(
    sets_df: DataFrame, threshold_percent: int, checkpoints: CheckpointScope
) -> DataFrame:
    """Return candidate ``centre`` and ``member`` pairs from different groups.

    The result includes every such pair with Jaccard similarity of at least ``threshold_percent``, and may contain
    duplicates. ``sets_df`` has the columns ``member``, ``group``, ``elements`` (distinct) and ``parities``.
    """
    size, suffix_length = col("size"), col("rest")
    sized_df = sets_df.withColumn("size", F.size("elements").cast("long"))
    elements_df = sized_df.select("member", size, explode("elements").alias("element"))
    shared_elements_df = elements_df.groupBy("element").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("member").orderBy(desc("count"), "element")
    prefixes_df = checkpoints.write(
        join_summary(elements_df, shared_elements_df, ["element"])
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(100 * suffix_length >= threshold_percent * size)
        .join(sets_df.select("member", "group", "parities"), "member")
    )

    # The smaller set in a pair is the centre. Join members to distinct (element, group, size) keys before expanding
    # to individual centres, so that pairs within a group are never generated.
    join_keys = ["element", "centre_group", "centre_size"]
    centres_df = prefixes_df.filter(
        (100 + threshold_percent) * suffix_length >= 2 * threshold_percent * size
    )
    centres_df = centres_df.select(
        "element", "group", "size", "member", "parities"
    ).toDF(*join_keys, "centre", "centre_parities")
    total_size = size + col("centre_size")
    eligible_df = join_summary(
        prefixes_df, centres_df.select(join_keys).distinct(), ["element"]
    ).filter(
        (col("group") != col("centre_group"))
        & (
            struct(size, "group")
            > struct(
                col("centre_size").alias("size"), col("centre_group").alias("group")
            )
        )
        & ((100 + threshold_percent) * suffix_length >= threshold_percent * total_size)
    )
    member_parities = col("parities")
    centre_parities = col("centre_parities")
    hamming_distance = sum(
        bit_count(member_parities[i].bitwiseXOR(centre_parities[i]))
        for i in range(_PARITY_WORDS)
    )
    pairs_df = eligible_df.join(centres_df, join_keys).filter(
        (100 + threshold_percent) * hamming_distance
        <= (100 - threshold_percent) * total_size
    )
    return pairs_df.select("centre", "member")
