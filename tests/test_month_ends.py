"""The screener's history against the screener itself, run on tables cut at each day."""

import datetime as dt
from collections import defaultdict
from dataclasses import replace
from math import exp, prod
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tickerforge.operators import backtest
from tickerforge.operators import fundamentals as fund
from tickerforge.operators import screener as scr
from tickerforge.plans.screening import RELAXED
from tickerforge.sources.tables import TableSet


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_the_screener_on_tables_cut_at_the_day(spark, data_root, scale):
    t = TableSet(spark, f"{data_root}/{scale}")
    history = backtest.screener_history(t.ohlcv, t.statements, t.stocks, RELAXED).collect()
    days = sorted(r.as_of for r in backtest.month_ends(t.ohlcv).collect())
    assert len(days) == 72 and {r.as_of for r in history} <= set(days)
    checked = 0
    for day in (days[47], days[59], days[-1]):
        bars = t.ohlcv.filter(F.col("trade_date") <= F.lit(day))
        filed = t.statements.filter(F.expr("try_to_date(fillingDate, 'yyyy-MM-dd')") <= F.lit(day))
        picks = scr.screen(t.stocks, scr.build_factors(bars, fund.merge_statements(filed)), RELAXED).collect()
        names = ["ticker", "current_price", "market_cap", "rs_percentile", "ebit", "revenue_cagr_3y", "pe_ratio"]
        assert sorted(tuple(r[n] for n in names) for r in history if r.as_of == day) == sorted(
            tuple(r[n] for n in names) for r in picks)
        checked += len(picks)
    assert checked or scale == "odd"


def test_forward_returns(spark):
    closes = [("A", dt.date(2024, 1, 30), 10.0), ("A", dt.date(2024, 1, 31), 0.0), ("A", dt.date(2024, 3, 5), 15.0),
              ("B", dt.date(2024, 2, 29), 4.0), ("B", dt.date(2024, 4, 2), 5.0)]
    ohlcv = spark.createDataFrame(closes, "ticker string, trade_date date, price_close double")
    rows = backtest.prices_known_at(ohlcv, backtest.month_ends(ohlcv)).collect()
    got = {(r.ticker, r.as_of.month): (r.current_price, r.forward_return) for r in rows}
    assert got == {("A", 1): (0.0, 0.0), ("A", 2): (0.0, 0.5), ("A", 3): (15.0, 0.0), ("A", 4): (15.0, None),
                   ("B", 2): (4.0, 0.0), ("B", 3): (4.0, 0.25), ("B", 4): (5.0, None)}


def test_odd_bars_in_prices_known_at_month_ends(spark):
    # Made-up bars: one without a date, one stored twice, and closes that are missing or not above 0.
    closes = [("A", None, 8.0), ("A", dt.date(2024, 1, 30), 10.0), ("A", dt.date(2024, 1, 30), 10.0),
              ("A", dt.date(2024, 1, 31), None), ("A", dt.date(2024, 2, 1), float("nan")), ("A", dt.date(2024, 2, 28), 20.0),
              ("A", dt.date(2024, 2, 29), -1.0), ("B", dt.date(2024, 2, 29), None), (None, dt.date(2024, 1, 31), 3.0)]
    ohlcv = spark.createDataFrame(closes, "ticker string, trade_date date, price_close double")
    rows = backtest.prices_known_at(ohlcv, backtest.month_ends(ohlcv), [1, 3]).collect()
    got = {(r.ticker, r.as_of.month, r.lookback_days): (
        r.current_price, r.forward_return, r.data_points,
        None if r.cumulative_return is None else round(exp(r.cumulative_return), 9)) for r in rows}
    assert len(got) == len(rows) and got == {
        ("A", 1, 1): (None, 1.0, 1, 1.0), ("A", 1, 3): (None, 1.0, 2, 1.25),
        ("A", 2, 1): (-1.0, None, 1, 2.0), ("A", 2, 3): (-1.0, None, 3, 2.5), ("B", 2, None): (None, None, None, None),
        (None, 1, None): (3.0, None, None, None), (None, 2, None): (3.0, None, None, None)}


def test_bars_are_shuffled_once_for_month_end_prices(spark):
    ohlcv = spark.createDataFrame([("A", dt.date(2024, 1, 30), 10.0)], "ticker string, trade_date date, price_close double")
    prices = backtest.prices_known_at(ohlcv, backtest.month_ends(ohlcv), [252])
    plan = prices._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticker") == 1


def _filings(spark):
    """Made-up bars at three month ends and filings, odd ones included."""
    bars = [("A", dt.date(2024, m, d), 2.0) for m, d in ((1, 31), (2, 29), (3, 28))] * 2
    ohlcv = spark.createDataFrame(bars, "ticker string, trade_date date, price_close double")
    kinds = ("income", "balance", "cashflow")
    filed = [(i, k, "A", "2024-01-31", "Q4", "2024-02-05", 10.0) for i, k in enumerate(kinds)]
    filed += [
        (7, "income", "A", "2024-01-31", "Q4", "2024-03-04", 30.0),  # restated, and landed twice
        (7, "income", "A", "2024-01-31", "Q4", "2024-03-04", 30.0),
        (-1, "income", "A", "2024-01-31", "Q4", "2024-03-05", 99.0),  # filed later, but older
        (8, "income", "A", "2024-01-31", "Q4", None, 98.0),
        (9, "income", "A", "2024-01-31", "Q4", "2024-04-01", 97.0),  # after the last month end
        (10, "income", "B", "2024-01-31", "Q4", "2024-01-05", 5.0),  # one kind only
    ]
    filed += [(20 + i, k, "A", None, None, f"2024-0{i + 1}-02", 7.0) for i, k in enumerate(kinds)]
    statements = spark.createDataFrame(
        [(*r[:6], r[6], r[6], 1.0, 4.0) for r in filed],
        "seq long, statement string, symbol string, date string, period string, fillingDate string, "
        "operatingIncome double, revenue double, netIncome double, weightedAverageShsOutDil double")
    return statements, ohlcv


def test_periods_as_known_at_each_month_end(spark):
    statements, ohlcv = _filings(spark)
    rows = backtest.periods_known_at(statements, ohlcv, backtest.month_ends(ohlcv)).collect()
    end = dt.date(2024, 1, 31)
    # A bar that is stored twice gives its period twice.
    got = [(r.ticker, r.as_of.month, r.period_end_date, r.report_type, r.ebit, r.market_cap) for r in rows]
    assert sorted(got, key=str) == sorted(
        [("A", 2, end, "Q4", 10.0, 8.0), ("A", 3, end, "Q4", 30.0, 8.0)] * 2 + [("A", 3, None, None, 7.0, None)], key=str)


def test_filings_are_shuffled_before_they_are_repeated_for_later_months(spark):
    statements, ohlcv = _filings(spark)
    periods = backtest.periods_known_at(statements, ohlcv, backtest.month_ends(ohlcv))
    above, below = periods._jdf.queryExecution().executedPlan().toString().split("Generate explode", 1)
    assert "Exchange hashpartitioning" not in above and "Exchange hashpartitioning" in below


def test_parameter_surface_sums_up_the_history(spark, sf_mid):
    t = TableSet(spark, sf_mid)
    surface = {(r.lookback_months, r.min_percentile): tuple(r)[2:] for r in backtest.parameter_surface(
        t.ohlcv, t.statements, t.stocks, RELAXED, [6, 12], [50, 80, 101]).collect()}
    assert len(surface) == 6 and surface[6, 101] == surface[12, 101] == (0, 0, None, None, 0.0)
    for months in (6, 12):
        history = backtest.screener_history(
            t.ohlcv, t.statements, t.stocks, replace(RELAXED, lookback_days=21 * months)).collect()
        for least in (50, 80):
            by_day = defaultdict(list)
            for r in history:
                if r.forward_return is not None and r.rs_percentile >= least:
                    by_day[r.as_of].append(r.forward_return)
            means = [mean(v) for v in by_day.values()]
            picks = [x for v in by_day.values() for x in v]
            assert picks and surface[months, least] == pytest.approx(
                (len(picks), len(means), mean(picks), min(means), prod(1 + m for m in means) - 1))
