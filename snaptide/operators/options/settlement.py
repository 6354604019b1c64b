"""Compare option payoffs at expiry with earlier traded prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, when

from snaptide.functions.clock import make_zoned_timestamp, to_local_date
from snaptide.operators.common.groups import first_per_group, join_summary
from snaptide.operators.market.calendar import with_last_trading_day
from snaptide.operators.market.series import filter_session_ticks, tick_sort_key
from snaptide.operators.options.positions import OPTION_KEYS
from snaptide.settings import Market
from snaptide.sources.chains import filter_chain_files, unpivot_sides, parse_strike_rows


def settle_options(
    files: DataFrame, ticks: DataFrame, holidays: DataFrame, market: Market = Market()
) -> DataFrame:
    """Return each option's last traded price per day, with its ``payoff`` at the settlement date's index close.

    An option settles on the last trading day on or before its expiry, and later quotes are ignored. If that
    date has no close, as with a future expiry, the settlement price and the payoff are null.
    """
    chains = with_last_trading_day(
        filter_chain_files(files), "expiry", holidays, "settlement_date"
    )
    unexpired_chains = chains.filter(
        col("modified_at")
        <= make_zoned_timestamp(col("settlement_date"), market.closes, market.zone)
    )
    traded_quotes = unpivot_sides(parse_strike_rows(unexpired_chains)).filter(
        col("last_price") > 0
    )
    daily_quotes = first_per_group(
        traded_quotes.withColumn(
            "download_date", to_local_date(col("modified_at"), market.zone)
        ),
        [*OPTION_KEYS, "download_date"],
        [desc("modified_at"), desc("file_path")],
    )
    ticks_by_day = filter_session_ticks(ticks, market).groupBy(
        "symbol", col("datetime").cast("date").alias("settlement_date")
    )
    closes = ticks_by_day.agg(F.max(tick_sort_key()).value.alias("settlement"))

    price_diff = col("settlement") - col("strike")
    payoff = when(
        price_diff.isNotNull(),
        greatest(
            lit(0.0), when(col("side") == "call", price_diff).otherwise(-price_diff)
        ),
    )
    return join_summary(
        daily_quotes, closes, ["symbol", "settlement_date"], "left"
    ).select(
        *OPTION_KEYS,
        "download_date",
        "last_price",
        "settlement_date",
        "settlement",
        payoff.alias("payoff"),
        (payoff / col("last_price")).alias("payoff_ratio"),
    )
