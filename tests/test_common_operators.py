"""Tests comparing the common distributed operators with plain Python and single-window reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, collect_list, desc, floor, rank, row_number

from snaptide.operators.common.bags import multiset_difference
from snaptide.operators.common.graphs import (
    shortest_path_depths,
    find_connected_components,
)
from snaptide.operators.common.groups import with_row_numbers
from snaptide.operators.common.ranks import exact_quantiles, with_descending_rank
from snaptide.operators.common.timeline import as_of_join, with_bounded_window_columns
from tests.support import assert_same_rows, create_df


def test_multiset_difference_handles_duplicates_and_nulls(spark):
    left = (
        [("hot", 1)] * 1000
        + [("a", None)] * 3
        + [(None, None), ("b", 2)]
        + [("chunk", 0)] * 7
    )
    right = [("hot", 1)] * 13 + [("a", None), ("b", 2), ("b", 2), ("c", 3)]
    difference_df = multiset_difference(
        create_df(spark, "k string, v int", left),
        create_df(spark, "k string, v int", right),
        chunk=7,
    )
    assert_same_rows(difference_df, (Counter(left) - Counter(right)).elements())


def test_row_numbers_are_consecutive_across_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    rng = Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", None]), value)
        for value in rng.sample(range(9999), 900)
    ]
    df = create_df(no_coalesce_session, "k string, v int", rows)
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("k").orderBy(desc("v")))
    )
    assert_same_rows(with_row_numbers(df, ["k"], [desc("v")], "n"), expected_df)


def test_quantiles_and_ranks_are_exact(spark):
    rng = Random(0)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**10) for _ in range(501)],
        "tied": rng.choices([0, 0, 0, 65_535, 65_536], k=400),
        None: [1, 4],
        "single": [9],
    }
    values_df = create_df(
        spark,
        "k string, v bigint",
        [(key, value) for key in groups for value in groups[key]],
    )
    with_nulls_df = values_df.union(
        create_df(spark, "k string, v bigint", [("wide", None), ("empty", None)])
    )
    probabilities = {"least": 0, "p25": 0.25, "median": 0.5, "greatest": 1}
    expected = [
        (key, *np.quantile(group, list(probabilities.values())).tolist(), sum(group))
        for key, group in groups.items()
    ]
    actual_df = exact_quantiles(
        with_nulls_df, ["k"], "v", probabilities, {"total": col("v")}
    )
    assert_same_rows(actual_df, [*expected, ("empty", *[None] * 5)])

    ranked_df = values_df.withColumn("place", rank().over(Window.orderBy(desc("v"))))
    assert_same_rows(with_descending_rank(values_df, "v", "place"), ranked_df)


@pytest.mark.parametrize("block_width", [1, 7, 40, 1000])
def test_bounded_window_columns_are_independent_of_block_width(spark, block_width):
    def build_window_columns(window):
        return {"around": collect_list("t").over(window.rowsBetween(-3, 3))}

    rng = Random(0)
    df = create_df(
        spark,
        "k string, t int",
        [(key, time) for key in "ab" for time in rng.sample(range(400), 150)],
    )
    actual_df = with_bounded_window_columns(
        df, ["k"], ["t"], floor(col("t") / block_width), 3, build_window_columns
    )
    assert_same_rows(
        actual_df,
        df.withColumns(build_window_columns(Window.partitionBy("k").orderBy("t"))),
    )


def test_as_of_join_matches_backward_within_tolerance(spark):
    times = Random(0).sample(range(-200, 200), 60)
    right_df = create_df(
        spark, "k string, t bigint, v int", [("a", time, -time) for time in times]
    )
    left_df = create_df(
        spark,
        "k string, t bigint",
        [(key, time) for key in "aab" for time in range(-200, 200)],
    )
    candidates = {
        left_time: [time for time in times if 0 <= left_time - time <= 5]
        for left_time in range(-200, 200)
    }
    expected = [
        ("a", left_time, max(matches), -max(matches))
        for left_time, matches in candidates.items()
        if matches
    ]
    assert_same_rows(as_of_join(left_df, right_df, ["k"], "t", 5), expected)


def test_connected_components_of_long_chain_and_random_graph(spark):
    rng = Random(0)
    graphs = {
        "chain": list(pairwise(rng.sample(range(200), 200))),
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(90)],
    }
    expected = []
    for name, edges in graphs.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for source, target in edges:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(members))
            for node, members in component_by_node.items()
            if node != min(members)
        ]
    edges = create_df(
        spark,
        "g string, source int, target int",
        [(g, *edge) for g in graphs for edge in graphs[g]],
    )
    assert_same_rows(find_connected_components(edges, ["g"]), expected)


def test_shortest_path_depths_handle_chains_branches_and_cycles(spark):
    rng = Random(0)
    graphs = {
        f"g{n}": [(None, 0), *(rng.choices(range(10), k=2) for _ in range(n))]
        for n in range(25)
    }
    graphs["chain"] = [
        (None, 0),
        *pairwise(range(150)),
        (20, 20),
        (30, 90),
        (149, 5),
        (201, 202),
        (202, 201),
    ]
    graphs["no way in"] = list(pairwise(range(40)))
    expected = []
    for name, edges in graphs.items():
        depths = {None: 0}
        for depth in range(len(edges)):
            depths |= {
                target: depth + 1
                for source, target in edges
                if depths.get(source) == depth and target not in depths
            }
        expected += [
            (name, str(node), depth) for node, depth in depths.items() if depth
        ]
    rows = [
        (g, None if source is None else str(source), str(target))
        for g in graphs
        for source, target in graphs[g]
    ]
    edges = create_df(spark, "g string, source string, target string", rows)
    assert_same_rows(shortest_path_depths(edges, ["g"]), expected)
