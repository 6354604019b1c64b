"""Positioning metrics derived from the open interest in downloaded option chains."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from snaptide.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    to_local_date,
)
from snaptide.operators.common.groups import first_per_group
from snaptide.operators.common.timeline import with_bounded_window_columns
from snaptide.settings import LOCAL_ZONE
from snaptide.sources.chains import (
    filter_chain_files,
    unpivot_sides,
    parse_strike_rows,
    filter_chains_with_strikes,
)

CHAIN_KEYS = ["file_path", "symbol", "expiry"]
OPTION_KEYS = ["symbol", "expiry", "strike", "side"]


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the most recently downloaded quote for each option, breaking ties by descending file path."""
    return first_per_group(
        quotes, OPTION_KEYS, [desc("modified_at"), desc("file_path")]
    )


def put_call_ratios(files: DataFrame) -> DataFrame:
    """Compute each chain's put-call ratios by open interest and volume, and each side's top strike by open interest."""

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    def max_oi_strike(oi_col: str) -> Column:
        return F.min(when(col(oi_col) > 0, struct(-col(oi_col), "strike"))).strike

    return (
        parse_strike_rows(filter_chain_files(files))
        .groupBy("modified_at", *CHAIN_KEYS)
        .agg(
            sum_or_zero("call_oi").alias("call_oi"),
            sum_or_zero("put_oi").alias("put_oi"),
            try_divide(sum_or_zero("put_oi"), sum_or_zero("call_oi")).alias("oi_ratio"),
            try_divide(sum_or_zero("put_volume"), sum_or_zero("call_volume")).alias(
                "volume_ratio"
            ),
            max_oi_strike("call_oi").alias("top_call_strike"),
            max_oi_strike("put_oi").alias("top_put_strike"),
        )
        .select(
            *CHAIN_KEYS,
            "modified_at",
            "call_oi",
            "put_oi",
            "oi_ratio",
            "volume_ratio",
            "top_call_strike",
            "top_put_strike",
        )
    )


def max_pain_strikes(files: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Find the strike that minimizes the payout to holders, using each day's latest chain per expiry.

    Moving up one strike increases the call payout by the strike step times the call open interest below
    it, and likewise downwards for puts. Running sums therefore give every payout without a self-join.
    """
    group_keys = ["symbol", "expiry", "download_date"]
    chains = filter_chains_with_strikes(filter_chain_files(files)).withColumn(
        "download_date", to_local_date(col("modified_at"), zone)
    )
    latest_chains = first_per_group(
        chains, group_keys, [desc("modified_at"), desc("file_path")]
    )

    def with_payout(strikes: DataFrame, side: str, order: Column) -> DataFrame:
        strike_window = Window.partitionBy(*group_keys).orderBy(order)
        cumulative_oi = F.sum(f"{side}_oi").over(
            strike_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        payout_increment = coalesce(
            cumulative_oi * F.abs(col("strike") - lag("strike").over(strike_window)),
            lit(0.0),
        )
        payout = F.sum("step").over(
            strike_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return strikes.withColumn("step", payout_increment).withColumn(
            f"{side}_payout", payout
        )

    min_payout = F.min(
        struct((col("call_payout") + col("put_payout")).alias("payout"), "strike")
    )
    return (
        parse_strike_rows(latest_chains)
        .transform(with_payout, "call", asc("strike"))
        .transform(with_payout, "put", desc("strike"))
        .groupBy(*group_keys, "file_path")
        .agg(
            min_payout.strike.alias("pain_strike"),
            min_payout.payout.alias("payout"),
            count("*").alias("strikes"),
        )
    )


def position_changes(files: DataFrame) -> DataFrame:
    """Compute and classify each option's price and open interest change since the last download with both values."""
    price_change = col("price_change")
    oi_change = col("oi_change")

    def build_delta_columns(window: WindowSpec) -> dict[str, Column]:
        source_cols = {
            "price_change": "last_price",
            "oi_change": "open_interest",
            "elapsed": "downloaded",
        }
        return {
            name: col(column) - lag(column).over(window)
            for name, column in source_cols.items()
        }

    quotes = unpivot_sides(parse_strike_rows(filter_chain_files(files))).dropna(
        subset=["last_price", "open_interest"]
    )
    deltas = with_bounded_window_columns(
        quotes.withColumn("downloaded", unix_micros("modified_at")),
        keys=OPTION_KEYS,
        order=["downloaded", "file_path"],
        block=floor_div(col("downloaded"), MICROS_PER_HOUR),
        reach=1,
        columns=build_delta_columns,
    )
    position_move = (
        when((price_change == 0) | (oi_change == 0), "flat")
        .when(
            oi_change > 0,
            when(price_change > 0, "long_buildup").otherwise("short_buildup"),
        )
        .otherwise(when(price_change > 0, "short_covering").otherwise("long_unwinding"))
    )
    return deltas.filter(price_change.isNotNull()).select(
        "file_path",
        "strike",
        "side",
        "symbol",
        "expiry",
        price_change,
        oi_change,
        floor_div(col("elapsed"), MICROS_PER_SECOND).alias("seconds_between"),
        position_move.alias("position_move"),
    )
