"""Black-Scholes option pricing, assuming a zero interest rate and no dividends."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, pandas_udf, sqrt

MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100

_QUADRATURE_STEP = 0.5
_QUADRATURE_NODES = [(_QUADRATURE_STEP * k) ** 2 for k in range(1, 13)]
_ERF_TAYLOR_COEFFICIENTS = [
    2 / math.sqrt(math.pi) * (-1) ** k / (math.factorial(k) * (2 * k + 1))
    for k in range(12)
]


def implied_volatility(
    price: Column, spot: Column, strike: Column, years_to_expiry: Column
) -> Column:
    """Compute the annualized implied volatility of an out-of-the-money European option from its ``price``.

    Return null if there is no solution between ``MIN_VOLATILITY`` and ``MAX_VOLATILITY``. At a zero interest
    rate, a put has the same price as a call with spot and strike swapped, so one formula covers both.
    Spark has no normal CDF, so root finding runs in NumPy through a vectorized pandas UDF.
    """

    def normal_cdf(x: np.ndarray) -> np.ndarray:
        """Compute the standard normal CDF to about 15 digits, including far into the tails.

        Near zero, erfc is evaluated by its Taylor series. Elsewhere its integral is evaluated by the
        trapezoidal rule with a pole correction (Chiarella and Reichel, 1968).
        """
        z = np.abs(x) / math.sqrt(2)
        z_small = np.minimum(z, _QUADRATURE_STEP)
        z_large = np.maximum(z, _QUADRATURE_STEP)
        erfc_series = 1 - z_small * np.polynomial.polynomial.polyval(
            z_small * z_small, _ERF_TAYLOR_COEFFICIENTS
        )
        z_squared = z_large * z_large
        quadrature_sum = 0.5 / z_squared + sum(
            math.exp(-node) / (node + z_squared) for node in _QUADRATURE_NODES
        )
        pole_correction = np.where(
            z_large < math.pi / _QUADRATURE_STEP,
            2
            / np.expm1(
                2
                * math.pi
                / _QUADRATURE_STEP
                * np.minimum(z_large, math.pi / _QUADRATURE_STEP)
            ),
            0,
        )
        erfc_quadrature = (
            2
            * _QUADRATURE_STEP
            / math.pi
            * z_large
            * np.exp(-z_squared)
            * quadrature_sum
            - pole_correction
        )
        tail = np.where(z < _QUADRATURE_STEP, erfc_series, erfc_quadrature) / 2
        return np.where(x < 0, tail, 1 - tail)

    def compute_price_and_vega(
        moneyness: np.ndarray, total_vol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the call price for spot 1 and strike ``moneyness``, and its derivative with respect to ``total_vol``."""
        d1 = total_vol / 2 - np.log(moneyness) / total_vol
        call_price = normal_cdf(d1) - moneyness * normal_cdf(d1 - total_vol)
        return call_price, np.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)

    @pandas_udf("double")
    def solve(
        prices: pd.Series, strike_ratios: pd.Series, sqrt_years: pd.Series
    ) -> pd.Series:
        target_price = prices.to_numpy()
        moneyness = strike_ratios.to_numpy()
        sqrt_t = sqrt_years.to_numpy()
        low = MIN_VOLATILITY * sqrt_t
        high = MAX_VOLATILITY * sqrt_t
        is_bracketed = (compute_price_and_vega(moneyness, low)[0] <= target_price) & (
            target_price <= compute_price_and_vega(moneyness, high)[0]
        )
        total_vol = np.where(is_bracketed, np.sqrt(low * high), np.nan)

        # Apply Newton's method to the log price, falling back to bisection when a step leaves the bracket.
        active_rows = np.flatnonzero(is_bracketed)
        for _ in range(_MAX_ITERATIONS):
            if not active_rows.size:
                break
            guess = total_vol[active_rows]
            model_price, vega = compute_price_and_vega(moneyness[active_rows], guess)
            too_high = model_price > target_price[active_rows]
            high[active_rows[too_high]], low[active_rows[~too_high]] = (
                guess[too_high],
                guess[~too_high],
            )
            with np.errstate(all="ignore"):
                newton_guess = (
                    guess
                    - np.log(model_price / target_price[active_rows])
                    * model_price
                    / vega
                )
            lower_bound = low[active_rows]
            upper_bound = high[active_rows]
            total_vol[active_rows] = np.where(
                (lower_bound <= newton_guess) & (newton_guess <= upper_bound),
                newton_guess,
                (lower_bound + upper_bound) / 2,
            )
            active_rows = active_rows[
                np.abs(total_vol[active_rows] - guess) > _TOLERANCE * guess
            ]
        return pd.Series(total_vol / sqrt_t)

    call_spot = least(spot, strike)
    call_strike = greatest(spot, strike)
    return solve(price / call_spot, call_strike / call_spot, sqrt(years_to_expiry))
