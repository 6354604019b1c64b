"""Find the symbols with the most correlated daily returns."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    least,
    lit,
    ln,
    max_by,
    pmod,
    sequence,
    sign,
    struct,
    unix_date,
    xxhash64,
)

from snaptide.operators.common.groups import top_n_per_group
from snaptide.operators.market.series import SYMBOL_DAY_KEYS, quote_ranges
from snaptide.settings import Market
from snaptide.workspace import materialize

# Each tile compares two blocks of about this many symbols, using matrices of about 8 MB each.
SYMBOLS_PER_BLOCK = 1_000

# Correlations that are equal when rounded to this many decimals are treated as ties.
_TIE_DECIMALS = 9
# A variance below this fraction of the mean square is floating-point noise in a constant series.
_NOISE_TOLERANCE = 1e-13

_CANDIDATES_SCHEMA = (
    "symbol string, peer string, correlation double, common_days bigint"
)


def top_correlated_peers(
    ticks: DataFrame,
    top_n: int = 5,
    min_days: int = 10,
    market: Market = Market(),
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's ``top_n`` most correlated peers, requiring at least ``min_days`` overlapping dates.

    The search is exact and covers all symbol pairs without materializing them as rows. Symbols are hashed
    into blocks, and each pair of blocks forms a tile. A tile is computed in one task with a few matrix
    multiplications, and emits only the top candidates for the symbols in both blocks.
    """
    series = materialize(_return_series(ticks, market))
    num_blocks = max(1, math.ceil(series.count() / block_size))
    own = pmod(xxhash64("symbol"), lit(num_blocks))
    other = col("other_block")
    num_partitions = min(
        num_blocks * (num_blocks + 1) // 2,
        4 * ticks.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = (
        series.withColumn(
            "other_block", explode(sequence(lit(0), lit(num_blocks - 1).cast("bigint")))
        )
        .withColumns(
            {
                "tile": least(own, other) * num_blocks + greatest(own, other),
                "side": sign(own - other),
            }
        )
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInPandas(_make_tile_search_fn(top_n, min_days), _CANDIDATES_SCHEMA)
    )
    order = [bround("correlation", _TIE_DECIMALS).desc(), col("peer")]
    ranked = top_n_per_group(candidates, ["symbol"], order, top_n)
    return ranked.select("symbol", "place", "peer", "correlation", "common_days")


def _return_series(ticks: DataFrame, market: Market) -> DataFrame:
    """Return one row per symbol, with its daily log ``returns`` and their ``days`` as parallel arrays."""
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    log_return = ln(col("close") / lag("close").over(date_window))
    return (
        quote_ranges(ticks, market)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(max_by("high", "datetime").alias("close"))
        .select(
            "symbol", unix_date("trade_date").alias("days"), log_return.alias("returns")
        )
        .where(col("returns").isNotNull())
        .groupBy("symbol")
        .agg(collect_list(struct("days", "returns")).alias("series"))
        .select("symbol", "series.days", "series.returns")
    )


def _make_tile_search_fn(
    top_n: int, min_days: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-tile pandas function. It is a closure so that executors do not need this package installed."""

    def build_matrices(
        block: pd.DataFrame, days: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        values, mask = np.zeros((2, len(block), len(days)))
        for row, (symbol_days, returns) in enumerate(
            zip(block["days"], block["returns"])
        ):
            columns = np.searchsorted(days, symbol_days)
            values[row, columns] = returns - np.median(returns)
            mask[row, columns] = 1
        return values, mask

    def select_top_peers(
        names: np.ndarray,
        peer_names: np.ndarray,
        correlation: np.ndarray,
        overlap: np.ndarray,
        eligible: np.ndarray,
    ) -> pd.DataFrame:
        score = np.where(eligible, correlation.round(_TIE_DECIMALS), -np.inf)
        top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top_n]
        rows, ranks = np.nonzero(np.take_along_axis(eligible, top_indices, axis=1))
        columns = top_indices[rows, ranks]
        return pd.DataFrame(
            {
                "symbol": names[rows],
                "peer": peer_names[columns],
                "correlation": correlation[rows, columns],
                "common_days": overlap[rows, columns].astype(np.int64),
            }
        )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("symbol")
        symbols = tile[tile["side"] <= 0]
        peers = tile[tile["side"] >= 0]
        if symbols.empty or peers.empty:
            return pd.DataFrame()
        days = np.unique(np.concatenate([*symbols["days"], *peers["days"]]))
        (x, mask_x), (y, mask_y) = build_matrices(symbols, days), build_matrices(
            peers, days
        )

        overlap = mask_x @ mask_y.T
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        sum_sq_x = (x * x) @ mask_y.T
        sum_sq_y = mask_x @ (y * y).T
        with np.errstate(divide="ignore", invalid="ignore"):
            ssd_x = sum_sq_x - sum_x**2 / overlap
            ssd_y = sum_sq_y - sum_y**2 / overlap
            correlation = np.clip(
                (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(ssd_x * ssd_y), -1, 1
            )
        eligible = (
            (overlap >= min_days)
            & (ssd_x > _NOISE_TOLERANCE * sum_sq_x)
            & (ssd_y > _NOISE_TOLERANCE * sum_sq_y)
        )
        names = symbols["symbol"].to_numpy()
        peer_names = peers["symbol"].to_numpy()
        if not tile["side"].any():
            np.fill_diagonal(eligible, False)
            return select_top_peers(names, peer_names, correlation, overlap, eligible)
        return pd.concat(
            [
                select_top_peers(names, peer_names, correlation, overlap, eligible),
                select_top_peers(
                    peer_names, names, correlation.T, overlap.T, eligible.T
                ),
            ]
        )

    return search_tile
