"""Account values and gains against a day-by-day walk through each account."""

import datetime as dt
from collections import defaultdict

from tests.helpers import rows_match
from tickerforge.operators.performance import account_performance, unpriced_entries


def above_zero(x):
    return x is not None and x > 0


def walked(trades, dividends, bars):
    """Month-end rows and left-out symbols, by adding up one entry after another."""
    month_ends = sorted({max(b.trade_date for b in bars if (b.trade_date.year, b.trade_date.month) == m)
                         for m in {(b.trade_date.year, b.trade_date.month) for b in bars}})
    prices, splits = defaultdict(list), defaultdict(list)
    for b in sorted(bars, key=lambda b: b.trade_date):
        if above_zero(b.close_unadj):
            prices[b.ticker].append((b.trade_date, b.close_unadj))
        if above_zero(b.split) and b.split != 1:
            splits[b.ticker].append((b.trade_date, b.split))
    newest = {(s, end): [p for on, p in own if on <= end][-1:] for s, own in prices.items() for end in month_ends}
    entries, left_out = defaultdict(list), set()
    for r in [*trades, *dividends]:
        day = dt.date.fromisoformat(r.date[:10]) if r.date else None
        if day and prices[r.symbol] and prices[r.symbol][0][0] <= day:
            entries[r.account].append((day, r))
        elif day:
            left_out.add((r.account, r.symbol))
    rows = []
    for account, own in entries.items():
        traded = [day for day, r in own if "side" in r]
        last, before = dt.date.min, 0.0
        for end in month_ends:
            value = bought = sold = paid = 0.0
            held = defaultdict(float)
            for day, r in own:
                new = last < day <= end
                if "side" not in r:
                    paid += r.amount * new
                elif day <= end:
                    shares, costs = abs(r.quantity), r.commission + r.fees
                    bought += (shares * r.price + costs) * (new and r.side == "buy")
                    sold += (shares * r.price - costs) * (new and r.side == "sell")
                    for on, factor in splits[r.symbol]:
                        shares *= factor if day < on <= end else 1
                    held[r.symbol] += shares if r.side == "buy" else -shares
            for symbol, shares in held.items():
                value += shares * newest[symbol, end][0]
            if traded and min(traded) <= end:
                amounts = value, bought, sold, paid, value - before - bought + sold + paid
                rows.append((account, end, *[a if abs(a) > 0.001 else 0.0 for a in amounts]))
                before = value
            last = end
    return rows, left_out


def test_splits_gaps_and_accounts_without_a_name(spark):
    # Made-up bars and trades: a split of 2, a month without bars of A, and a sale of everything.
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, 30), 10.0, None), ("B", dt.date(2024, 1, 31), 5.0, 1.0), ("A", dt.date(2024, 2, 20), 6.0, 2.0),
         ("B", dt.date(2024, 3, 28), float("nan"), None), ("A", dt.date(2024, 4, 30), 7.0, 0.0)],
        "ticker string, trade_date date, close_unadj double, split double")
    trades = spark.createDataFrame(
        [(None, "A", "2024-01-30T09:31:00-05:00", "buy", 10.0, 4.0, 1.0, 0.0),
         (None, "A", "2024-03-30T15:59:00-04:00", "sell", 6.5, -8.0, 0.0, 1.0),
         ("x", "B", "2024-01-02T09:31:00-05:00", "buy", 5.0, 1.0, 0.0, 0.0),
         ("x", "C", "2024-01-31T09:31:00-05:00", "buy", 5.0, 1.0, 0.0, 0.0), ("x", "B", None, "buy", 5.0, 1.0, 0.0, 0.0)],
        "account string, symbol string, date string, side string, price double, quantity double, commission double, fees double")
    dividends = spark.createDataFrame([(None, "A", "2024-02-20T12:00:00-05:00", 3.0)],
                                      "account string, symbol string, date string, amount double")
    got = account_performance(trades, dividends, bars).collect()
    rows_match([tuple(r) for r in got], [
        (None, dt.date(2024, 1, 31), 40.0, 41.0, 0.0, 0.0, -1.0),
        (None, dt.date(2024, 2, 20), 48.0, 0.0, 0.0, 3.0, 11.0),
        (None, dt.date(2024, 3, 28), 48.0, 0.0, 0.0, 0.0, 0.0),
        (None, dt.date(2024, 4, 30), 0.0, 0.0, 51.0, 0.0, 3.0)])
    assert sorted((r.account, r.symbol, r.trades, r.priced_from) for r in unpriced_entries(trades, dividends, bars).collect()) == [
        ("x", "B", 1, dt.date(2024, 1, 31)), ("x", "C", 1, None)]
    assert account_performance(trades.limit(0), dividends.limit(0), bars).count() == 0
    assert account_performance(trades, dividends, bars.limit(0)).count() == 0
