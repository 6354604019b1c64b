"""Option price consistency checks, and valuation against the spot price at download time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, median, struct, unix_micros, when

from snaptide.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    from_micros,
    make_zoned_timestamp,
    to_local_micros,
    to_micros,
)
from snaptide.functions.parsing import is_positive
from snaptide.functions.pricing import implied_volatility
from snaptide.operators.common.timeline import as_of_join
from snaptide.operators.options.positions import CHAIN_KEYS
from snaptide.settings import Market
from snaptide.sources.chains import filter_chain_files, unpivot_sides, parse_strike_rows

MAX_SPOT_AGE_SECONDS = 300

_YEAR = 365 * MICROS_PER_DAY
# Well below any tick size, and well above the floating-point error of subtracting two prices.
_PRICE_EPSILON = 1e-6


def with_spot(
    chains: DataFrame,
    ticks: DataFrame,
    market: Market = Market(),
    max_age_seconds: int = MAX_SPOT_AGE_SECONDS,
) -> DataFrame:
    """Add ``spot`` and ``spot_time`` from the symbol's latest tick as of each download.

    Both are null if there is no tick within ``max_age_seconds``.
    """
    index_prices = (
        ticks.filter(is_positive(col("value")))
        .groupBy("symbol", to_micros(col("datetime")).alias("at"))
        .agg(F.max("value").alias("spot"))
    )
    timestamped_chains = chains.withColumn(
        "at", to_local_micros(col("modified_at"), market.zone)
    )
    spots = as_of_join(
        timestamped_chains,
        index_prices,
        ["symbol"],
        "at",
        max_age_seconds * MICROS_PER_SECOND,
    )
    return (
        timestamped_chains.join(spots, ["at", "symbol"], "left")
        .withColumn("spot_time", from_micros(col("read_at")))
        .drop("at", "read_at")
    )


def atm_straddles(
    files: DataFrame, ticks: DataFrame, market: Market = Market()
) -> DataFrame:
    """Compute each chain's at-the-money straddle price and implied move."""
    candidate = struct(
        F.abs(col("strike") - col("spot")),
        "strike",
        (col("call_ltp") + col("put_ltp")).alias("price"),
    )
    nearest = col("nearest")
    return (
        parse_strike_rows(with_spot(filter_chain_files(files), ticks, market))
        .groupBy("spot_time", "spot", *CHAIN_KEYS)
        .agg(F.min(when(col("spot").isNotNull(), candidate)).alias("nearest"))
        .select(
            *CHAIN_KEYS,
            "spot_time",
            "spot",
            nearest.strike.alias("atm_strike"),
            nearest.price.alias("straddle"),
            (nearest.price / col("spot")).alias("implied_move"),
        )
    )


def price_inversions(files: DataFrame) -> DataFrame:
    """Find last prices that violate no-arbitrage bounds relative to the next lower traded strike.

    As the strike increases, call prices must not rise and put prices must not fall (``wrong_way``), and
    neither may change by more than the strike step (``too_far``). A violation means that one of the two
    prices is stale or was parsed incorrectly.
    """
    strike_window = Window.partitionBy("file_path", "side").orderBy("strike")
    price_diff = col("last_price") - col("lower_price")
    spread_price = when(col("side") == "put", price_diff).otherwise(-price_diff)
    strike_step = col("strike") - col("lower_strike")
    return (
        unpivot_sides(parse_strike_rows(filter_chain_files(files)))
        .filter(col("last_price") > 0)
        .select(
            *CHAIN_KEYS,
            "side",
            "strike",
            "last_price",
            lag("strike").over(strike_window).alias("lower_strike"),
            lag("last_price").over(strike_window).alias("lower_price"),
        )
        .withColumn(
            "fault",
            when(spread_price < 0, "wrong_way").when(
                spread_price - strike_step > _PRICE_EPSILON, "too_far"
            ),
        )
        .filter(col("fault").isNotNull())
    )


def put_call_parity_gaps(files: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compute the implied index ``forward`` at each strike where both the call and the put have traded.

    Put-call parity implies the same forward at every strike of a download, so the median is used as the
    ``consensus``. A strike is ``stale`` if its relative deviation exceeds ``tolerance``, which indicates
    that one of its prices comes from an older trade. No index ticks are required.
    """
    traded_strikes = parse_strike_rows(filter_chain_files(files)).filter(
        (col("call_ltp") > 0) & (col("put_ltp") > 0)
    )
    forward = col("forward")
    consensus = col("consensus")
    return (
        traded_strikes.select(
            *CHAIN_KEYS,
            "strike",
            (col("strike") + col("call_ltp") - col("put_ltp")).alias("forward"),
        )
        .withColumn("consensus", median(forward).over(Window.partitionBy("file_path")))
        .withColumn(
            "stale",
            F.abs(forward - consensus) > tolerance * F.abs(consensus) + _PRICE_EPSILON,
        )
    )


def volatility_smiles(
    files: DataFrame, ticks: DataFrame, market: Market = Market()
) -> DataFrame:
    """Compute the implied volatility of the out-of-the-money option at each traded strike of each chain.

    Options expire at market close. Chains without a spot price or downloaded after expiry are excluded.
    """
    spot = col("spot")
    strike = col("strike")
    years_to_expiry = col("years")
    price = col("last_price")
    expires_at = make_zoned_timestamp(col("expiry"), market.closes, market.zone)
    unexpired_chains = (
        with_spot(filter_chain_files(files), ticks, market)
        .withColumn(
            "years", (unix_micros(expires_at) - unix_micros("modified_at")) / _YEAR
        )
        .filter(spot.isNotNull() & (years_to_expiry > 0))
    )
    is_call = strike >= spot
    return (
        parse_strike_rows(unexpired_chains)
        .select(
            "file_path",
            strike,
            when(is_call, "call").otherwise("put").alias("side"),
            spot,
            years_to_expiry,
            when(is_call, col("call_ltp"))
            .otherwise(col("put_ltp"))
            .alias("last_price"),
        )
        .filter(price > 0)
        .withColumn(
            "implied_vol", implied_volatility(price, spot, strike, years_to_expiry)
        )
    )
