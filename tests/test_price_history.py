"""Restated prices, holes in the history and renames against plain Python models.

All rows that are not read from the test tables are made up.
"""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tests.helpers import rows_match
from tickerforge.operators import adjustments, gaps, renames
from tickerforge.operators import returns as ret
from tickerforge.plans import jobs, master
from tickerforge.sources.daily import DailyTable
from tickerforge.sources.tables import SCHEMAS, TableSet

D0 = dt.date(2024, 1, 1)  # a Monday


def _bars(spark, rows):
    """Bars from (ticker, day number, fields)."""
    names = SCHEMAS["ohlcv"].names
    full = [dict(ticker=t, trade_date=D0 + dt.timedelta(d), **f) for t, d, f in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], SCHEMAS["ohlcv"])


def _number(x):
    return None if x is None or math.isnan(x) else x


def restated(bars):
    """What the restatement gives for one ticker's bars, oldest first, by its definition for each bar."""
    def split(b):
        return b.split if (_number(b.split) or 0) > 0 else 1.0

    def dividend(b):
        return b.dividend if (_number(b.dividend) or 0) > 0 else 0.0

    if not any(split(b) != 1 or dividend(b) for b in bars):
        return
    kept, last = [], None
    for b in bars:
        kept.append(1 - dividend(b) * split(b) / last if last else 1.0)
        last = b.close_unadj if (_number(b.close_unadj) or 0) > 0 else last
    for i, b in enumerate(bars):
        by_splits = math.prod(split(x) for x in bars[i + 1:])
        by_dividends = math.prod(k for k in kept[i + 1:] if k > 0)
        raw, old = _number(b.close_unadj), _number(b.price_close)
        close = None if raw is None else raw / by_splits
        ok = (close or 0) > 0 and (old or 0) > 0
        others = [_number(x) * close / old if ok and _number(x) is not None else None
                  for x in (b.price_open, b.price_high, b.price_low)]
        yield (b.ticker, b.trade_date, *others, close, None if close is None else close * by_dividends)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatement_matches_its_definition(spark, data_root, scale):
    promoted = master.price_promotion(spark, f"{data_root}/{scale}")
    events = promoted.filter("(split > 0 AND split <> 1) OR dividend > 0").select("ticker").distinct()
    chosen = [r.ticker for r in events.orderBy("ticker").limit(4).collect()]
    by_ticker = defaultdict(list)
    for b in promoted.filter(promoted.ticker.isin(chosen)).collect():
        by_ticker[b.ticker].append(b)
    want = [r for bars in by_ticker.values() for r in restated(sorted(bars, key=lambda b: b.trade_date))]
    got = master.price_restatement(spark, f"{data_root}/{scale}")
    assert got.select("ticker").distinct().count() == events.count()
    assert want
    rows_match([tuple(r) for r in got.filter(got.ticker.isin(chosen)).collect()], want)


def test_returns_across_a_split_follow_the_unadjusted_closes(spark):
    """A stock at 100 splits two for one, then pays 5; bars from before the split were stored as they were."""
    closes = [(100.0, 1.0, 0.0), (102.0, None, None), (51.5, 2.0, 0.0), (50.0, 1.0, 5.0), (49.0, 0.0, -1.0)]
    bars = _bars(spark, [("S", i, dict(price_close=c, price_open=c, close_unadj=c, split=s, dividend=d))
                         for i, (c, s, d) in enumerate(closes)] + [("Q", 0, dict(price_close=1.0, split=1.0))])
    got = adjustments.restate_prices(bars)
    assert {r.ticker for r in got.collect()} == {"S"}
    day = {r.trade_date: r.log_return for r in ret.log_returns(got).collect()}
    assert day[D0 + dt.timedelta(2)] == pytest.approx(math.log(51.5 * 2 / 102))
    total = {(r.trade_date - D0).days: r.close_total for r in got.collect()}
    assert total[2] == pytest.approx(51.5 * (1 - 5 / 51.5)) and total[4] == 49
    again = adjustments.restate_prices(got.drop("close_total"))
    rows_match([tuple(r) for r in again.collect()], [tuple(r) for r in got.collect()])


def test_restatement_job_appends_to_changes(spark, sf_small, scratch):
    plan = jobs.price_restatement_job(spark, sf_small)
    jobs.price_restatement_job(spark, sf_small, None, scratch)
    jobs.price_promotion_job(spark, sf_small, None, scratch)  # the same batch again: restated bars stay
    appended = {n: DailyTable(spark, sf_small, n, scratch).rows() for n in ("ohlcv", "daily_log_returns")}
    appended["daily_log_returns"] = appended["daily_log_returns"].filter("log_return IS NOT NULL")
    for name in ("ohlcv", "daily_log_returns"):
        touched = plan["restated_prices"].select("ticker").distinct()
        rows_match(*[[tuple(r) for r in out[name].join(touched, "ticker", "left_semi").collect()]
                     for out in (appended, plan)])


def holes(stored, landed, active):
    """The plan day by day, for sets of (ticker, date)."""
    newest = max(d for _, d in stored)
    days = sorted({d for _, d in stored | landed if d <= newest and d.weekday() < 5})
    for ticker in {t for t, _ in stored}:
        own = {d for t, d in stored if t == ticker}
        last = max(days, default=newest) if ticker in active else max(own)
        run = []
        for d in [d for d in days if min(own) <= d <= last] + [None]:
            if d is not None and d not in own:
                run.append(d)
            elif run:
                yield ticker, run[0], run[-1], len(run), sum((ticker, x) in landed for x in run)
                run = []


def test_holes_match_a_walk_through_the_days(spark):
    rng = random.Random(9)
    for _ in range(4):
        stored = {(t, D0 + dt.timedelta(d)) for t in "ABCDEFGH" for d in range(40) if rng.random() < 0.45}
        landed = {(t, D0 + dt.timedelta(d)) for t in "ABCDEFGHI" for d in range(50) if rng.random() < 0.3}
        ohlcv = _bars(spark, [(t, (d - D0).days, {}) for t, d in stored])
        batch = spark.createDataFrame(
            [(i, t, f"{d}T00:00:00.000Z") for i, (t, d) in enumerate(landed)] + [(999, "A", None), (998, "A", "soon")],
            "seq long, ticker string, date string")
        batch = batch.selectExpr("*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                                        for f in SCHEMAS["bar_batches"] if f.name not in batch.columns])
        symbols = spark.createDataFrame([("A", 1), ("B", 1), ("C", 0), ("D", None), ("Z", 1)], "ticker string, is_active int")
        got = {tuple(r) for r in gaps.backfill_plan(ohlcv, batch, symbols).collect()}
        assert got == set(holes(stored, landed, {"A", "B", "Z"}))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holes_of_the_stored_tables(spark, data_root, scale):
    t = TableSet(spark, f"{data_root}/{scale}")
    stored = {(r.ticker, r.trade_date) for r in t.ohlcv.select("ticker", "trade_date").collect()}
    landed = {(r.ticker, r.trade_date) for r in gaps.normalise_landed_bars(t.bar_batches).collect() if r.trade_date}
    active = {r.ticker for r in t.symbols.filter("is_active = 1").collect()}
    tickers = set(sorted({x for x, _ in stored})[:15])
    got = {tuple(r) for r in master.backfill_plan(spark, f"{data_root}/{scale}").collect() if r.ticker in tickers}
    days = {("", d) for _, d in stored | landed}  # other tickers only tell which days were traded
    want = {h for h in holes({x for x in stored if x[0] in tickers} | {d for d in days if d[1] <= max(d for _, d in stored)},
                             {x for x in landed if x[0] in tickers}, active) if h[0]}
    assert got == want and got


def test_filled_holes_are_gone(spark, scratch):
    """B trades daily; A lacks days 1 to 3 and 8, of which days 2 and 8 have landed, and day 9, which nothing fills."""
    stored = [("B", d) for d in range(12)] + [("A", d) for d in (0, 4, 7, 10, 11)]
    _bars(spark, [(t, d, dict(price_close=1.0 + d)) for t, d in stored]).write.parquet(f"{scratch}/ohlcv.parquet")
    spark.createDataFrame([(i, "A", f"{D0 + dt.timedelta(d)}T00:00:00.000Z", 50.0) for i, d in enumerate((2, 8, 4))],
                          "seq long, ticker string, date string, adjClose double").write.parquet(f"{scratch}/bar_batches.parquet")
    spark.createDataFrame([("A", 1)], "ticker string, is_active short").write.parquet(f"{scratch}/symbols.parquet")
    before = jobs.gap_backfill_job(spark, scratch, None, f"{scratch}/changes")
    assert {((r.first_day - D0).days, r.days, r.landed_days) for r in before["backfill_plan"].collect()} == {
        (1, 3, 1), (8, 2, 1)}
    assert before["ohlcv"].filter("price_close = 50").count() == 2, "a stored bar outside the holes was loaded again"
    after = jobs.gap_backfill_job(spark, scratch, None, f"{scratch}/changes")
    assert {((r.first_day - D0).days, r.days, r.landed_days) for r in after["backfill_plan"].collect()} == {
        (1, 1, 0), (3, 1, 0), (9, 1, 0)}


def judged(requests, stored):
    """Refuse until nothing changes, beginning with all requests accepted."""
    asked = {(a, b) for a, b in requests if a and b and b.strip() and a != b}
    refused = {x for x in asked if sum(y[1] == x[1] for y in asked) > 1 or sum(y[0] == x[0] for y in asked) > 1}
    while True:
        leaving = {a for a, b in asked - refused}
        more = {x for x in asked - refused if x[1] in stored and x[1] not in leaving}
        if not more:
            return asked - refused
        refused |= more


def test_chains_swaps_and_collisions(spark):
    rng = random.Random(5)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(13)]  # its end is free
    stuck = [(f"s{i}", f"s{i + 1}") for i in range(9)]  # its end stays in use
    ring = [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)]
    requests = chain + stuck + ring + [("A", "B"), ("B", "A"), ("X", "Y"), ("Z", "Y"), ("W", "X"), ("V", " "), ("V", None),
                                       ("U", "U"), ("T", "new")]
    requests += [(f"q{rng.randrange(12)}", f"q{rng.randrange(12)}") for _ in range(9)]
    stored = {x for r in requests for x in r if x} - {"c13", "new"}
    rng.shuffle(requests)
    got = renames.judge_renames(spark.createDataFrame(requests, "old_ticker string, new_ticker string"),
                                spark.createDataFrame([(x,) for x in sorted(stored)], "ticker string")).collect()
    want = judged(requests, stored)
    assert {(r.old_ticker, r.new_ticker) for r in got if not r.refused} == want
    assert set(chain + ring + [("A", "B"), ("B", "A")]) <= want and not set(stuck) & want
    assert {r.refused for r in got} >= {None, "wanted_twice", "in_use"}


def test_renamed_history_keeps_every_bar(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    t = TableSet(spark, source)
    moved = master.rename_history(spark, source)
    names = {(r.old_ticker, r.ticker) for r in moved.select("old_ticker", "ticker").distinct().collect()}
    requests = [(r.old_ticker, r.new_ticker) for r in renames.rename_requests(t.ticker_requests).collect()]
    stored = {r.ticker for r in renames.stored_tickers([t.ohlcv, t.symbols, t.stocks, t.adr_whitelist]).collect()}
    accepted = judged(requests, stored)
    with_bars = {r.ticker for r in t.ohlcv.select("ticker").distinct().collect()}
    assert names == {x for x in accepted if x[0] in with_bars}
    out = jobs.rename_job(spark, source, scratch)
    assert out["ohlcv"].count() == t.ohlcv.count() == out["ohlcv"].select("ticker", "trade_date").distinct().count()
    assert out["refused_renames"].count() == len({x for x in requests if x[1] and x[1].strip() and x[0] != x[1]} - accepted)
