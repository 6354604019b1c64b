"""Reports on option positions and prices."""

from pyspark.sql import DataFrame, SparkSession

from snaptide.operators.options import positions, valuation
from snaptide.operators.options.settlement import settle_options
from snaptide.sources.datasets import load


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the put-call ratios and the strikes with the highest open interest for each download."""
    return positions.put_call_ratios(load(spark, data_dir, "option_files"))


def max_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settlement strike that minimizes the payout to option holders, per day and expiry."""
    return positions.max_pain_strikes(load(spark, data_dir, "option_files"))


def open_interest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option's price and open interest changes between downloads, and classify the position change."""
    return positions.position_changes(load(spark, data_dir, "option_files"))


def option_price_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price inversions between adjacent strikes, which would distort the volatility smile."""
    return valuation.price_inversions(load(spark, data_dir, "option_files"))


def atm_straddle_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's at-the-money straddle, using the index level as of its download time."""
    return valuation.atm_straddles(
        load(spark, data_dir, "option_files"), load(spark, data_dir, "ticks")
    )


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied volatility smile of each download from out-of-the-money option prices."""
    return valuation.volatility_smiles(
        load(spark, data_dir, "option_files"), load(spark, data_dir, "ticks")
    )


def option_expiry_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's payoff at the index close on expiry, along with its last price on each prior day."""
    return settle_options(
        *(
            load(spark, data_dir, name)
            for name in ("option_files", "ticks", "market_holidays")
        )
    )


def stale_option_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify strikes in thinly traded chains that violate put-call parity because of a stale last price."""
    return valuation.put_call_parity_gaps(load(spark, data_dir, "thin_option_files"))
