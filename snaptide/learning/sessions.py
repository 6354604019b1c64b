"""Cluster trading sessions by their intraday price pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    col,
    count,
    lit,
    row_number,
    try_divide,
    when,
)

from snaptide.operators.market.series import (
    SYMBOL_DAY_KEYS,
    minute_closes,
    symbol_day_window,
)
from snaptide.settings import Market
from snaptide.workspace import materialize

SHAPE_COLUMNS = ("shape_1", "shape_2", "shape_3", "shape_4")


def compute_session_shapes(
    ticks: DataFrame, min_closes: int = 20, market: Market = Market()
) -> DataFrame:
    """Compute the cumulative price change after each quarter of a day's closes, normalized by the day's range."""
    day_window = symbol_day_window("minute")
    close = col("close")
    close_count = col("closes")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def nth_close(n: Column | int) -> Column:
        return F.max(when(col("close_no") == n, close))

    def normalized_change(quarter: int) -> Column:
        return try_divide(
            nth_close(ceil(quarter * close_count / len(SHAPE_COLUMNS))) - nth_close(1),
            F.max(close) - F.min(close),
        )

    return (
        minute_closes(ticks, market)
        .withColumns(
            {
                "close_no": row_number().over(day_window),
                "closes": count("*").over(full_day_window),
            }
        )
        .filter(close_count >= min_closes)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            *(
                normalized_change(quarter).alias(name)
                for quarter, name in enumerate(SHAPE_COLUMNS, start=1)
            )
        )
        .filter(col(SHAPE_COLUMNS[0]).isNotNull())
    )


def cluster_sessions(
    ticks: DataFrame,
    num_clusters: int = 5,
    restarts: int = 2,
    market: Market = Market(),
) -> DataFrame:
    """Return ``compute_session_shapes`` with a k-means ``cluster_no``, ordered from falling to rising days.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``restarts`` seeded runs is used.
    """
    shapes = materialize(compute_session_shapes(ticks, market=market))
    if shapes.isEmpty():
        return shapes.withColumn("cluster_no", lit(0))
    features_df = shapes.select(
        array_to_vector(array(*SHAPE_COLUMNS)).alias("features")
    )
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(features_df)
        for seed in range(restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = array(
        *(
            sum(
                (col(name) - float(mean)) ** 2
                for name, mean in zip(SHAPE_COLUMNS, centroid)
            )
            for centroid in sorted(best_model.clusterCenters(), key=sum)
        )
    )
    return shapes.withColumn(
        "cluster_no", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def summarize_clusters(sessions: DataFrame) -> DataFrame:
    """Return the session count and mean shape of each cluster."""
    means = (avg(name).alias(name) for name in SHAPE_COLUMNS)
    return sessions.groupBy("cluster_no").agg(count("*").alias("sessions"), *means)
