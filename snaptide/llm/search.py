"""Exact maximum inner product search, using branch and bound over one ball tree per shard.

No point within ``radius`` of ``centre`` scores more than ``query . centre + radius * |query|`` (Ram and Gray,
"Maximum Inner-Product Search Using Cone Trees", 2012). Nodes are visited in descending order of this upper
bound, and pruned for queries whose current k-th score exceeds it. Shards are searched in rounds of increasing
size. Each round starts from the k-th scores of earlier rounds, so later shards return only top-k candidates.
"""

import heapq
import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from snaptide.llm.batches import local_indices, distribute_package
from snaptide.operators.common.groups import first_per_group, top_n_per_group
from snaptide.workspace import CheckpointScope, materialize

ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096

_LEAF_SIZE = 128
_ROUND_GROWTH_FACTOR = 8
_SENTINEL_SCORE = np.iinfo(np.int64).min
# Bounds are computed in floating point, so widen them by much more than the relative rounding error.
_BOUND_TOLERANCE = 1e-9


class _Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple["_Ball", ...]


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to floor(``scale`` * x), or to null if it is null or not finite."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding`` (see ``quantize``); other columns are ignored.
    A query never matches its own id, and ties are broken by the smaller id. Rows with a null id, vector or
    component are dropped. Shorter vectors, including empty ones, are zero-padded. Duplicate vectors are ranked
    separately, while queries are deduplicated by id, keeping the smallest vector. Scores must fit in 64 bits.

    Each task holds one shard of about ``rows_per_shard`` vectors and one block of about ``queries_per_block`` queries.
    """
    distribute_package(vectors.sparkSession)
    with CheckpointScope() as checkpoints:
        vectors = checkpoints.write(
            _filter_valid_vectors(vectors).withColumn(
                "lot", xxhash64(monotonically_increasing_id())
            )
        )
        queries = first_per_group(
            _filter_valid_vectors(queries), ["vec_id"], ["embedding"]
        ).withColumnRenamed("vec_id", "query_id")
        queries = checkpoints.write(queries)
        n_shards = max(1, math.ceil(vectors.count() / rows_per_shard))
        n_blocks = max(1, math.ceil(queries.count() / queries_per_block))
        vectors = vectors.select(
            "vec_id", "embedding", pmod("lot", lit(n_shards)).cast("int").alias("shard")
        )
        queries = queries.withColumn(
            "block", pmod(xxhash64("query_id"), lit(n_blocks)).cast("int")
        )

        top_k, next_shard = None, 0
        while next_shard < n_shards:
            shard_range = range(
                next_shard, min(n_shards, max(1, next_shard * _ROUND_GROWTH_FACTOR))
            )
            candidates = _run_search_round(
                queries, vectors, top_k, k, shard_range, n_blocks
            )
            ranked = top_n_per_group(
                candidates, ["query_id"], [desc("score"), "vec_id"], k
            )
            top_k, next_shard = (
                checkpoints.write(ranked, replacing=top_k),
                shard_range.stop,
            )
        return materialize(
            top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: x.isNotNull())
    )


def _run_search_round(
    queries: DataFrame,
    vectors: DataFrame,
    top_k: DataFrame | None,
    k: int,
    shard_range: range,
    blocks: int,
) -> DataFrame:
    """Return the current ``top_k`` matches plus the candidates in ``shard_range`` that may replace them."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    if top_k is None:
        queries = queries.withColumn("kth_score", lit(None).cast("long"))
    else:
        kth_scores = top_k.filter(col("place") == k).select(
            "query_id", col("score").alias("kth_score")
        )
        queries = queries.join(kth_scores, "query_id", "left")
    grouped_queries = queries.withColumn("shard", explode_range(shard_range)).groupBy(
        "shard", "block"
    )
    round_vectors = vectors.filter(
        col("shard").between(shard_range[0], shard_range[-1])
    ).withColumn("block", explode_range(range(blocks)))
    candidates = grouped_queries.cogroup(
        round_vectors.groupBy("shard", "block")
    ).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, score long",
    )
    return candidates if top_k is None else candidates.unionByName(top_k.drop("place"))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    kth_scores = block["kth_score"].fill_null(_SENTINEL_SCORE).to_numpy().copy()
    top_scores = np.full((len(block), k), _SENTINEL_SCORE)
    top_ids = np.zeros((len(block), k), np.int64)

    if len(block) and len(shard):
        queries, points = np.split(
            _to_matrix([*block["embedding"].chunks, *shard["embedding"].chunks]),
            [len(block)],
        )
        scorer = _make_exact_scorer(queries, points)

        def update_top_k(query_rows: np.ndarray, point_rows: np.ndarray) -> None:
            leaf_scores = np.where(
                query_ids[query_rows, None] == vec_ids[point_rows],
                _SENTINEL_SCORE,
                scorer(query_rows, point_rows),
            )
            has_candidate = (leaf_scores >= kth_scores[query_rows, None]).any(axis=1)
            query_rows = query_rows[has_candidate]
            leaf_scores = leaf_scores[has_candidate]
            all_scores = np.hstack([top_scores[query_rows], leaf_scores])
            all_ids = np.hstack(
                [
                    top_ids[query_rows],
                    np.broadcast_to(vec_ids[point_rows], leaf_scores.shape),
                ]
            )
            order = np.lexsort((all_ids, ~all_scores))[:, :k]
            top_scores[query_rows], top_ids[query_rows] = (
                np.take_along_axis(values, order, 1) for values in (all_scores, all_ids)
            )
            kth_scores[query_rows] = np.maximum(
                kth_scores[query_rows], top_scores[query_rows, -1]
            )

        tree = _build_ball_tree(points.astype(float), np.arange(len(points)))
        _branch_and_bound(tree, queries.astype(float), kth_scores, update_top_k)

    is_candidate = (top_scores > _SENTINEL_SCORE) & (top_scores >= kth_scores[:, None])
    return pa.table(
        {
            "query_id": query_ids[is_candidate.nonzero()[0]],
            "vec_id": top_ids[is_candidate],
            "score": top_scores[is_candidate],
        }
    )


def _build_ball_tree(points: np.ndarray, rows: np.ndarray) -> _Ball:
    """Build a ball tree by recursively splitting the rows in half along the axis between two distant points."""
    node_points = points[rows]
    center = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - center, axis=1)
    radius = distances.max() + _BOUND_TOLERANCE * (
        distances.max() + np.linalg.norm(center)
    )
    if len(rows) <= _LEAF_SIZE:
        return _Ball(center, radius, rows, ())
    pivot_a = node_points[distances.argmax()]
    pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
    splits = np.array_split(rows[np.argsort(node_points @ (pivot_a - pivot_b))], 2)
    return _Ball(
        center,
        radius,
        rows,
        tuple(_build_ball_tree(points, child_rows) for child_rows in splits),
    )


def _branch_and_bound(
    tree: _Ball,
    queries: np.ndarray,
    kth_scores: np.ndarray,
    visit_leaf: Callable[[np.ndarray, np.ndarray], None],
) -> None:
    """Call ``visit_leaf`` with each leaf's unpruned queries and its rows. The callback updates ``kth_scores`` in place."""
    query_norms = np.linalg.norm(queries, axis=1)
    tiebreaker = count()
    heap = []

    def enqueue(node: _Ball, query_rows: np.ndarray) -> None:
        upper_bounds = (
            queries[query_rows] @ node.centre + node.radius * query_norms[query_rows]
        )
        heapq.heappush(
            heap,
            (-upper_bounds.max(), next(tiebreaker), node, query_rows, upper_bounds),
        )

    enqueue(tree, np.arange(len(queries)))
    while heap:
        _, _, node, query_rows, upper_bounds = heapq.heappop(heap)
        query_rows = query_rows[upper_bounds >= kth_scores[query_rows]]
        if not query_rows.size:
            continue
        for child in node.halves:
            enqueue(child, query_rows)
        if not node.halves:
            visit_leaf(query_rows, node.rows)


def _make_exact_scorer(
    queries: np.ndarray, points: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the inner products of selected query and point rows.

    Uses doubles where possible: they are faster, and exact as long as every partial sum fits in 53 bits.
    """
    score_bound = (
        np.linalg.norm(queries, axis=1).max()
        * np.linalg.norm(points, axis=1).max()
        * (1 + _BOUND_TOLERANCE)
    )
    if score_bound >= 2**63:
        raise OverflowError(
            "Inner products may not fit 64 bits. Quantize the vectors with a smaller scale."
        )
    if score_bound < 2**53:
        queries, points = queries.astype(float), points.astype(float)
    return lambda query_rows, point_rows: (
        queries[query_rows] @ points[point_rows].T
    ).astype(np.int64)


def _to_matrix(chunks: list[pa.ListArray]) -> np.ndarray:
    vectors = pa.concat_arrays(chunks)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), local_indices(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
