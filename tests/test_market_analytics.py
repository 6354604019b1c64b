"""Tests for market and option analytics that cannot be expressed in SQL, checked against Python references."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace, replace

from snaptide import schemas
from snaptide.functions.pricing import implied_volatility
from snaptide.operators.market.indicators import exponential_averages
from snaptide.operators.market.layouts import summarize_new_layouts, recover_quotes
from snaptide.operators.market.peers import top_correlated_peers
from snaptide.operators.market.quality import frozen_runs, spikes
from snaptide.operators.options.valuation import put_call_parity_gaps
from snaptide.sources.datasets import load
from tests.samples import make_quote_page
from tests.support import (
    QUERIES,
    assert_approx_quantiles,
    assert_same_rows,
    create_df,
    instant,
    run_reference_sql,
    to_tuples,
    wall,
)


def compute_indicators_in_python(closes):
    """Iteratively compute the fast EMA, slow EMA and RSI for sorted ``(symbol, minute, close)`` rows."""

    def update_ema(ema, value, alpha):
        return value if ema is None else alpha * value + (1 - alpha) * ema

    state = {}
    for symbol, minute, close in closes:
        prev_close, fast_ema, slow_ema, avg_gain, avg_move = state.get(
            symbol, [None] * 5
        )
        fast_ema = update_ema(fast_ema, close, 2 / 13)
        slow_ema = update_ema(slow_ema, close, 2 / 27)
        if prev_close is not None:
            avg_gain = update_ema(avg_gain, max(close - prev_close, 0), 1 / 14)
            avg_move = update_ema(avg_move, abs(close - prev_close), 1 / 14)
        state[symbol] = close, fast_ema, slow_ema, avg_gain, avg_move
        yield symbol, minute, close, fast_ema, slow_ema, (
            100 * avg_gain / avg_move if avg_move else None
        )


def compute_black_scholes_price(side, spot, strike, years, volatility):
    def normal_cdf(x):
        return math.erfc(-x / math.sqrt(2)) / 2

    sign = 1 if side == "call" else -1
    total_vol = volatility * math.sqrt(years)
    d1 = math.log(spot / strike) / total_vol + total_vol / 2
    return sign * (
        spot * normal_cdf(sign * d1) - strike * normal_cdf(sign * (d1 - total_vol))
    )


def test_exponential_averages_match_python_reference(spark, any_dir):
    closes = sorted(
        (row[0], row[1], row[5])
        for row in run_reference_sql(any_dir, "stream_minute_bars")
    )
    assert_same_rows(
        QUERIES["tick_ema"](spark, str(any_dir)), compute_indicators_in_python(closes)
    )


def test_exponential_averages_handle_dense_sparse_and_frozen_series(spark):
    rng = Random(0)
    market_open = wall("2025-01-01 09:15")
    trading_minutes = [
        market_open + timedelta(days=day, minutes=minute)
        for day in range(40)
        for minute in range(376)
    ]
    ticks = [("FULL", time, rng.uniform(90, 110)) for time in trading_minutes]
    ticks += [
        ("DAILY", market_open + timedelta(days=day), rng.uniform(90, 110))
        for day in range(60)
    ]
    ticks += [
        ("FROZEN", time, {0: 5.0, 1: 7.0}.get(index, 6.0))
        for index, time in enumerate(trading_minutes[:3000])
    ]
    assert_same_rows(
        exponential_averages(create_df(spark, schemas.TICKS, ticks)),
        compute_indicators_in_python(ticks),
    )


def test_rsi_is_stable_when_feed_is_frozen_for_weeks(spark):
    times = [
        wall("2025-01-01 09:15") + timedelta(days=day, minutes=n)
        for day in range(32)
        for n in range(376)
    ]
    closes = [5.0, 7.0, *[6.0] * (len(times) - 4), 8.0, 8.0]
    actual_df = exponential_averages(
        create_df(spark, schemas.TICKS, [("A", *tick) for tick in zip(times, closes)])
    )
    expected = [None, 100.0, *[100 * 26 / 27] * (len(times) - 4), 100.0, 100.0]
    assert_same_rows(actual_df.select("minute_start", "rsi_14"), zip(times, expected))


@pytest.mark.parametrize(
    ("operator", "name"), [(frozen_runs, "frozen_quote_runs"), (spikes, "price_spikes")]
)
def test_frozen_runs_and_spikes_are_independent_of_block_size(
    spark, awkward_dir, operator, name
):
    assert_same_rows(
        operator(load(spark, str(awkward_dir), "ticks"), block_seconds=60),
        run_reference_sql(awkward_dir, name),
    )


def test_correlated_peers_are_independent_of_block_size(spark, any_dir):
    peers_df = top_correlated_peers(load(spark, str(any_dir), "ticks"), block_size=2)
    assert_same_rows(peers_df, run_reference_sql(any_dir, "correlated_peers"))


def test_correlated_peers_break_ties_by_name(spark):
    closes = [Random(day).uniform(90, 110) for day in range(12)]
    times = [wall("2025-01-01 10:00") + timedelta(days=day) for day in range(12)]
    ticks = [
        (symbol, time, close * ord(symbol))
        for symbol in "HGFEDCBA"
        for time, close in zip(times, closes)
    ]
    peers_df = top_correlated_peers(
        create_df(spark, schemas.TICKS, ticks), block_size=3
    ).filter("symbol = 'C'")
    assert_same_rows(peers_df.select("place", "peer"), enumerate("ABDEF", start=1))


def test_return_quantiles_are_within_rank_error(spark, any_dir):
    returns = defaultdict(list)
    for symbol, _, log_return in run_reference_sql(any_dir, "_minute_returns"):
        returns[symbol].append(log_return)
        returns[None].append(log_return)

    actual = {
        row[0]: row[1:]
        for row in to_tuples(QUERIES["approx_return_quantiles"](spark, str(any_dir)))
    }
    assert actual.keys() == returns.keys()
    for symbol, (count, *estimates) in actual.items():
        assert count == len(returns[symbol])
        assert_approx_quantiles(
            estimates, returns[symbol], (0.01, 0.05, 0.5, 0.95, 0.99), 0.002
        )


def test_implied_volatility_inverts_black_scholes_price(spark):
    cases = []
    strikes = (20.0, 97.0, 100.0, 101.0, 300.0)
    maturities = (1e-6, 0.02, 1.0)
    for strike, years, volatility in product(
        strikes, maturities, (0.005, 0.02, 0.3, 4.9, 6.0)
    ):
        price = compute_black_scholes_price(
            "call" if strike >= 100 else "put", 100, strike, years, volatility
        )
        if price > 1e-200:
            cases.append(
                (
                    len(cases),
                    price,
                    strike,
                    years,
                    volatility if 0.01 <= volatility <= 5 else None,
                )
            )
    quotes_df = create_df(
        spark,
        "n int, price double, strike double, years double, expected double",
        cases,
    )
    implied_vol = implied_volatility(
        col("price"), lit(100.0), col("strike"), col("years")
    )
    assert_same_rows(
        quotes_df.select("n", implied_vol), quotes_df.select("n", "expected")
    )


def test_volatility_smiles_cover_and_reprice_all_out_of_the_money_quotes(
    spark, any_dir
):
    spots = {
        path: (spot, years)
        for path, _, spot, years in run_reference_sql(any_dir, "_spots")
        if years > 0
    }
    expected = [
        (path, strike, side, *spots[path], price)
        for path, strike, side, _, _, _, price, _, _ in run_reference_sql(
            any_dir, "option_quote_table"
        )
        if path in spots
        and (price or 0) > 0
        and (side == "call") == (strike >= spots[path][0])
    ]
    actual = to_tuples(QUERIES["implied_volatility"](spark, str(any_dir)))
    assert actual
    assert_same_rows([row[:-1] for row in actual], expected)
    for _, strike, side, spot, years, price, volatility in actual:
        if volatility is None:
            min_price, max_price = (
                compute_black_scholes_price(side, spot, strike, years, bound)
                for bound in (0.01, 5)
            )
            assert not min_price <= price <= max_price
        else:
            assert compute_black_scholes_price(
                side, spot, strike, years, volatility
            ) == pytest.approx(price, rel=1e-9)


def test_recovers_quotes_after_css_classes_are_renamed(spark, data_dir):
    pages_df = load(spark, str(data_dir), "quote_pages").filter("status_code = 200")
    renamed_html = regexp_replace(
        regexp_replace("html", "fxKbKc", "last"), "ygUjEc", "when"
    )
    recovered_df = recover_quotes(pages_df.withColumn("html", renamed_html)).select(
        "poll_id", "value", "datetime"
    )
    actual = {poll_id: quote for poll_id, *quote in to_tuples(recovered_df)}
    expected = {
        row[0]: list(row[3:])
        for row in run_reference_sql(data_dir, "quote_html_extract")
        if None not in row
    }
    common_ids = expected.keys() & actual.keys()
    assert len(actual) == pages_df.count()
    assert (
        sum(actual[poll_id] == expected[poll_id] for poll_id in common_ids)
        >= 0.999 * len(common_ids)
        > 0
    )


def test_recovery_prefers_value_consistent_with_last_known_price(spark):
    timestamp_html = "<div class=when>Feb 7, 10:01:00 AM</div>"
    html_pages = [
        make_quote_page("1,000"),
        f"<div class=last>1,010</div><div class=change>10</div>{timestamp_html}",
        f"<div class=last>77</div>{timestamp_html}",
        "<form><p>Agree to go on</form>",
        None,
    ]
    polls = [
        (n, "A", instant(f"2025-02-07 10:0{n}"), 200, page)
        for n, page in enumerate(html_pages)
    ]
    recovered_df = recover_quotes(create_df(spark, schemas.QUOTE_PAGES, polls))
    expected = [
        (1, "confirmed", 1010.0),
        (2, "unconfirmed", 77.0),
        (3, "no_quote", None),
        (4, "no_quote", None),
    ]
    assert_same_rows(recovered_df.select("poll_id", "status", "value"), expected)
    assert_same_rows(
        summarize_new_layouts(recovered_df),
        [("div", "last", "div", "when", polls[1][2], polls[2][2], 2, 1, 1)],
    )


def test_recovers_quotes_from_any_tag_and_nesting_depth(spark):
    timestamp = "Feb 7, 10:01:00 AM"
    html_pages = [
        f"<div class=p>31,<div><div>402</div></div>.15</div><div>{timestamp}</div>",
        f"<p><span>+0.7%</span> <span>31,402.15</span><br><span>{timestamp} GMT+5:30</span></p>",
        f"<table><tr><td>{timestamp}</td></tr><tr><td>31,402.15</td><td>7</td></tr></table>",
        f"<b>9</b><i>Jan 1, 6:00:00 AM</i><main>{'<div>' * 40}<b>&#8377;31,402.15</b><time>{timestamp}</time></main>",
    ]
    polls = [
        (n, "A", instant("2025-02-07 10:02"), 200, page)
        for n, page in enumerate(html_pages)
    ]
    recovered_df = recover_quotes(create_df(spark, schemas.QUOTE_PAGES, polls))
    assert_same_rows(
        recovered_df.select("value", "datetime"),
        [(31402.15, wall("2025-02-07 10:01"))] * len(html_pages),
    )


def test_prices_recovered_from_redesigned_pages_are_near_previous_close(
    spark, data_dir
):
    pages_df = load(spark, str(data_dir), "redesign_pages")
    close_col = replace(
        regexp_extract("html", r"Previous close ([\d,.]+)", 1), lit(",")
    ).try_cast("double")
    recovered_df = QUERIES["redesign_quote_recovery"](spark, str(data_dir))
    actual = to_tuples(
        recovered_df.join(pages_df, "poll_id")
        .filter(close_col.isNotNull())
        .select("value", close_col)
    )
    assert sum(value is not None for value, _ in actual) >= 0.95 * len(actual) > 0
    assert all(
        value == pytest.approx(prev_close, rel=0.1)
        for value, prev_close in actual
        if value
    )


def test_put_call_parity_flags_strike_with_stale_price(spark):
    content = (
        "strike,call_ltp,put_ltp\n90,11,1\n100,4,4\n110,1,14\n120,0.5,20.55\n130,-,30\n"
    )
    files_df = create_df(
        spark,
        schemas.WHOLE_FILES,
        [("chains/A/13-Feb-2025/thin.csv", instant("2025-02-07"), content)],
    )
    expected = [
        (90.0, 100.0, False),
        (100.0, 100.0, False),
        (110.0, 97.0, True),
        (120.0, 99.95, False),
    ]
    assert_same_rows(
        put_call_parity_gaps(files_df).select("strike", "forward", "stale"), expected
    )
