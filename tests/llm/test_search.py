import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from snaptide.llm import search
from snaptide.llm.search import quantize, find_top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def find_top_k_brute_force(queries, vectors, k):
    for query_id, query in queries:
        negated_scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("spread", "shard_rows"), [(3, 300), (1000, 5000), (10**9, 7)])
def test_top_k_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, spread, shard_rows
):
    rng = random.Random(spread)
    n_vectors = 3000 if shard_rows > 10 else 100
    vectors = [
        (vec_id, [rng.randint(-spread, spread) if vec_id % 3 else 2 for _ in range(4)])
        for vec_id in range(n_vectors)
    ]
    queries = [*vectors[::70], (-1, [0, 0, 0, 0])]
    result = find_top_inner_products(
        create_df(spark, INTEGER_VECTOR_SCHEMA, queries),
        create_df(spark, INTEGER_VECTOR_SCHEMA, vectors),
        10,
        shard_rows,
        16,
    )
    assert_same_rows(result, find_top_k_brute_force(queries, vectors, 10))


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, -0.25]),
        (2, [0.75, 0.5, 2.0]),
        (2, [0.75, 0.5, 2.0]),
        (3, []),
        (4, [-0.001, 3.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_df(
        spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows
    )
    df = with_conflicting_columns(
        df.withColumn("embedding", quantize(col("embedding"), 4)), "shard", "query_id"
    )
    quantized_rows = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert_same_rows(
        find_top_inner_products(df, df, 10),
        find_top_k_brute_force(dict(quantized_rows).items(), quantized_rows, 10),
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [])
    assert (
        find_top_inner_products(vectors_df, empty_df, 3).collect()
        == find_top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )


def test_rejects_inner_products_that_overflow_int64(spark):
    df = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        find_top_inner_products(df, df, 1)


def test_branch_and_bound_prunes_most_leaves_for_clustered_points():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(16, 8)), 500, axis=0) + rng.normal(
        scale=0.02, size=(8000, 8)
    )
    best_scores = np.array([-np.inf])
    visited_indices = []

    def visit_leaf(query_indices, point_indices):
        visited_indices.extend(point_indices)
        best_scores[0] = max(best_scores[0], (points[point_indices] @ points[0]).max())

    search._branch_and_bound(
        search._build_ball_tree(points, np.arange(8000)),
        points[:1],
        best_scores,
        visit_leaf,
    )
    assert best_scores[0] == pytest.approx((points @ points[0]).max())
    assert len(visited_indices) < 4000
