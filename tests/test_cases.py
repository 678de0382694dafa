"""Small hand-built cases with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerforge.functions.timefmt import with_zoned_iso
from tickerforge.operators import fundamentals as fund
from tickerforge.operators import orders as od
from tickerforge.operators import prices as px
from tickerforge.operators import returns as ret
from tickerforge.operators import universe as uv
from tickerforge.operators.keyed import upsert
from tickerforge.operators.portfolio import value_holdings
from tickerforge.plans import screening
from tickerforge.sources.tables import OHLCV, SCHEMAS, SYMBOLS

D = dt.date


def bars(spark, rows):
    full = [(t, d, None, None, None, c, None, None, None, None) for t, d, c in rows]
    return spark.createDataFrame(full, OHLCV)


def test_log_returns_skip_bad_closes(spark):
    df = bars(spark, [("A", D(2024, 1, 1), 100.0), ("A", D(2024, 1, 2), 110.0),
                      ("A", D(2024, 1, 3), 0.0), ("A", D(2024, 1, 4), None),
                      ("A", D(2024, 1, 5), 99.0)])
    got = {r.trade_date: r.log_return for r in ret.log_returns(df).collect()}
    assert set(got) == {D(2024, 1, 2), D(2024, 1, 5)}
    assert got[D(2024, 1, 2)] == pytest.approx(0.0953102, abs=1e-7)
    assert got[D(2024, 1, 5)] == pytest.approx(-0.1053605, abs=1e-7)


def test_percentile_ties_share_lowest_rank(spark):
    df = spark.createDataFrame([("A", 0.1), ("B", 0.1), ("C", 0.2), ("D", 0.3)],
                               "ticker string, cumulative_return double")
    got = {r.ticker: r.rs_percentile for r in ret.rs_percentile(df).collect()}
    assert got == pytest.approx({"A": 0.0, "B": 0.0, "C": 200 / 3, "D": 100.0})


def test_coverage_threshold(spark):
    rows = [("A", D(2020, 1, 1) + dt.timedelta(i), 0.01) for i in range(201)]
    rows += [("B", D(2020, 1, 1) + dt.timedelta(i), 0.01) for i in range(202)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, log_return double")
    assert [r.ticker for r in ret.trailing_return(df, 252).collect()] == ["B"]


def fundamentals_rows(spark, rows):
    cols = fund.FUNDAMENTAL_COLUMNS
    data = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(r)
        data.append(tuple(base[c] for c in cols))
    from tickerforge.sources.tables import FUNDAMENTALS
    return spark.createDataFrame(data, FUNDAMENTALS)


def test_revenue_cagr(spark):
    f = fundamentals_rows(spark, [
        {"ticker": "A", "period_end_date": D(2020 + i, 12, 31), "report_type": "FY",
         "revenue": v} for i, v in enumerate([100.0, 110.0, 121.0, 133.1])
    ] + [
        {"ticker": "B", "period_end_date": D(2020 + i, 12, 31), "report_type": "FY",
         "revenue": v} for i, v in enumerate([100.0, 110.0, 121.0])
    ] + [{"ticker": "B", "period_end_date": D(2019, 12, 31), "report_type": "FY",
          "revenue": 0.0}])
    got = {r.ticker: r.cagr_3y for r in fund.revenue_cagr(f).collect()}
    assert got["A"] == pytest.approx(0.1)
    assert got["B"] is None


def test_weekend_period_end_exact_versus_next(spark):
    f = fundamentals_rows(spark, [{"ticker": "A", "period_end_date": D(2023, 12, 31),
                                   "report_type": "Q4", "shares_outstanding": 10.0,
                                   "net_income": 0.0}])
    o = bars(spark, [("A", D(2024, 1, 2), 5.0), ("A", D(2023, 12, 29), 4.0)])
    assert fund.fundamental_ratios(f, o, "exact").count() == 0
    nxt = fund.fundamental_ratios(f, o, "next").collect()
    assert len(nxt) == 1 and nxt[0].price_date == D(2024, 1, 2)
    assert nxt[0].market_cap == 50.0 and nxt[0].pe_ratio is None


def test_promotion_gate_and_idempotence(spark):
    stored = bars(spark, [("A", D(2024, 1, 1), 1.0)])

    def batch(n_bad):
        rows = [(i, "B", D(2024, 1, 1) + dt.timedelta(i), None, None, None, -1.0, None, None,
                 None, None) for i in range(n_bad)]
        return spark.createDataFrame(rows, "seq long, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in OHLCV.fields))

    assert px.promote_prices(stored, batch(1000)).count() == 1001
    assert px.promote_prices(stored, batch(1001)).count() == 1
    once = px.promote_prices(stored, batch(10))
    twice = px.promote_prices(once, batch(10))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_stale_sweep_boundary(spark):
    as_of = D(2025, 1, 2)
    sym = spark.createDataFrame([
        ("A", "a", "NYSE", "stock", 0, None, None, 1, D(2020, 1, 1)),
        ("B", "b", "NYSE", "stock", 0, None, None, 1, D(2020, 1, 1)),
    ], SYMBOLS)
    o = bars(spark, [("A", as_of - dt.timedelta(30), 1.0), ("B", as_of - dt.timedelta(31), 1.0)])
    got = {r.ticker: (r.is_active, r.end_date) for r in uv.deactivate_stale(sym, o, as_of).collect()}
    assert got["A"] == (1, None)
    assert got["B"] == (0, as_of - dt.timedelta(31))


def test_upsert_is_idempotent(spark):
    old = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    new = spark.createDataFrame([("B", 3), ("C", 4)], "k string, v int")
    once = upsert(old, new, "k")
    assert sorted(once.collect()) == sorted(upsert(once, new, "k").collect())
    assert sorted(tuple(r) for r in once.collect()) == [("A", 1), ("B", 3), ("C", 4)]


def test_zoned_iso_daylight_saving(spark):
    df = spark.createDataFrame([("3/8/2024",), ("3/11/2024",), ("bad",)], "d string")
    got = [r.date for r in with_zoned_iso(df, F.col("d"), F.lit("09:31:00"), "America/New_York").collect()]
    assert got == ["2024-03-08T09:31:00-05:00", "2024-03-11T09:31:00-04:00", None]


def test_stop_ticket_choice(spark):
    plans = spark.createDataFrame([
        ("w", "s", 2, "A", 10.0, 5.0, None, 0.0, 7.0),
        ("w", "s", 3, "B", 10.0, 5.0, None, 40.0, 0.0),
        ("w", "s", 4, "C", 10.0, 5.0, None, 40.0, 7.0),
        ("w", "s", 5, "D", 10.0, 5.0, None, 0.0, 0.0),
        ("w", "s", 6, "E", 10.0, 0.5, None, 1.0, 1.0),
    ], "workbook string, sheet string, col_no int, ticker string, price double, shares double, "
       "limit_price double, stop_price double, trail_percent double")
    tickets, rejects = od.prepare_orders(plans)
    stops = {r.ticker: (r.order_type, r.stop_price, r.trail_percent)
             for r in tickets.filter("kind = 'stop'").collect()}
    assert stops == {"A": ("TRAIL", None, 7.0), "B": ("STP", 40.0, None),
                     "C": ("TRAIL", 40.0, 7.0)}
    assert [r.ticker for r in rejects.collect()] == ["E"]


def test_table_function_equals_screener(spark, sf_mid):
    relaxed = screening.screener_winners(spark, sf_mid, screening.RELAXED).collect()
    screening.screener_table_function(spark, sf_mid)
    via_sql = spark.sql(
        "SELECT * FROM screener_winners(min_price => 10, min_market_cap => 1e6, "
        "min_ebit => 1e6, min_revenue_cagr => 0, min_rs_percentile => 50)").collect()
    assert [tuple(r) for r in relaxed] == [tuple(r) for r in via_sql]
    positional = spark.sql("SELECT * FROM screener_winners(10, 1e6, 252, 1e6, 0, 50)").collect()
    assert [tuple(r) for r in positional] == [tuple(r) for r in relaxed]


REQUEST = ("seq", "order_id", "action", "ticker", "side", "order_type", "quantity", "limit_price", "stop_price",
           "trail_percent", "trail_amount", "time_force", "currency")


def order_requests(spark, *rows):
    """Order requests made up for the tests, numbered in the order given."""
    full = [tuple({"seq": n, **row}.get(c) for c in REQUEST) for n, row in enumerate(rows, 1)]
    return spark.createDataFrame(full, SCHEMAS["order_requests"])


def test_order_tickets(spark):
    nan = float("nan")
    reqs = order_requests(
        spark,
        dict(order_id=1, action="new", ticker="A", side="B", order_type="LMT", quantity=10, limit_price=5.0,
             stop_price=4.0),
        dict(order_id=2, action="new", ticker="B", side="X", order_type="MKT", quantity=10),
        dict(order_id=3, action="new", ticker="C", side="S", order_type="TRAIL", quantity=10, trail_percent=0.0),
        dict(order_id=4, action="new", ticker="D", side="S", order_type="TRAIL", quantity=10, stop_price=40.0,
             trail_percent=7.0, currency="CAD"),
        dict(order_id=5, action="new", ticker="E", side="B", order_type="MKT", quantity=0),
        dict(order_id=6, action="new", ticker="F", side="B", order_type="MKT", quantity=3, time_force="DAY"),
        dict(order_id=1, action="new", ticker="Z", side="B", order_type="MKT", quantity=1),
        dict(order_id=7, action="new", ticker="G", side="B", order_type="LMT", quantity=3, limit_price=nan),
        dict(order_id=8, action="new", ticker="H", side="B", quantity=3),
        dict(order_id=9, action="new", ticker=" ", side="B", order_type="MKT", quantity=3),
        dict(order_id=10, action="cancel"),
        dict(order_id=11, action="new", ticker="K", side="S", order_type="STP", quantity=1, stop_price=-1.0),
        dict(order_id=12, action="new", ticker="L", side="S", order_type="TRAIL", quantity=1, stop_price=-1.0,
             trail_percent=5.0))
    got = {r.order_id: r for r in od.order_tickets(reqs).collect()}
    assert {n: r.reason for n, r in got.items()} == {
        1: None, 2: "invalid_side", 3: "invalid_trail", 4: None, 5: "bad_quantity", 6: None, 7: "missing_limit",
        8: "unknown_order_type", 9: "no_ticker", 11: "missing_stop", 12: "invalid_trail"}
    assert (got[1].ticker, got[1].side, got[1].time_in_force, got[1].limit_price) == ("A", "BUY", "GTC", 5.0)
    assert got[1].stop_price is None and got[2].side is None and got[7].limit_price is None
    assert (got[4].side, got[4].currency, got[4].stop_price, got[4].trail_percent) == ("SELL", "CAD", 40.0, 7.0)
    assert got[6].time_in_force is None and got[8].time_in_force == "GTC"


def test_amended_orders(spark):
    def sent(n, kind, **more):
        return dict(order_id=n, action="new", ticker="A", side="B", order_type=kind, quantity=10, **more)

    def change(n, **more):
        return dict(order_id=n, action="replace", **more)

    reqs = order_requests(
        spark, change(1, quantity=99), sent(1, "MKT"),
        sent(2, "LMT", limit_price=5.0), change(2, limit_price=6.0), change(2, quantity=7, stop_price=1.0),
        sent(3, "MKT"), dict(order_id=3, action="cancel"), change(3, quantity=5),
        sent(4, "TRAIL", trail_percent=5.0), change(4, trail_percent=-1.0),
        sent(5, "TRAIL", trail_percent=5.0, stop_price=9.0), change(5, trail_amount=2.0),
        sent(6, "MKT", ), change(6, quantity=0), sent(7, "STP"), change(7, stop_price=3.0))
    got = {r.order_id: r for r in od.amend_orders(reqs).collect()}
    assert {n: (r.state, r.reason) for n, r in got.items()} == {
        1: ("kept", None), 2: ("replaced", None), 3: ("cancelled", None), 4: ("refused", "invalid_trail"),
        5: ("replaced", None), 6: ("refused", "bad_quantity")}
    assert (got[2].limit_price, got[2].quantity, got[2].stop_price) == (6.0, 7, None)
    assert got[3].quantity == 10 and got[4].trail_percent == 5.0 and got[6].quantity == 10
    assert (got[5].trail_percent, got[5].trail_amount, got[5].stop_price) == (None, 2.0, 9.0)


def test_holdings_are_valued_at_the_newest_close_above_zero(spark):
    rows = [("u", ("A", None, 1), 10.0, 2.0), ("u", ("A", None, 1), 10.0, 2.0), ("u", ("A", "X", 1), -4.0, 1.0),
            ("u", ("B", None, 2), -3.0, 5.0), ("u", ("C", None, 3), 1.0, 1.0), ("u", ("D", None, 4), 0.0, 1.0),
            ("u", (None, None, 5), 1.0, 1.0), ("v", ("C", None, 3), 2.0, 1.0)]
    o = bars(spark, [("A", D(2024, 1, 2), 3.0), ("A", D(2024, 1, 3), 0.0), ("B", D(2024, 1, 3), 4.0),
                     ("A", D(2024, 1, 4), float("nan"))])
    stocks = spark.createDataFrame([("A", "A Co", None, "Tech", None)], SCHEMAS["stocks"])
    got = {(r.account, r.symbol): r for r in value_holdings(
        spark.createDataFrame(rows, SCHEMAS["positions"]), o, stocks).collect()}
    assert set(got) == {("u", "A"), ("u", "B"), ("u", "C"), ("v", "C")}
    a, b, c = got["u", "A"], got["u", "B"], got["u", "C"]
    assert (a.sector, a.position, a.cost, a.price, a.price_date) == ("Tech", 6.0, 16.0, 3.0, D(2024, 1, 2))
    assert (a.market_value, a.gain, a.weight) == (18.0, 2.0, 0.6)
    assert (b.market_value, b.gain, b.weight) == (-12.0, 3.0, -0.4)
    assert (c.price, c.market_value, c.weight, got["v", "C"].weight) == (None, None, None, None)


def test_large_loads_are_judged_by_their_share_of_anomalies(spark):
    rows = spark.range(30_000).selectExpr("if(id < 2000, 0D, 1D) price_close", "1D price_high", "1D price_low",
                                          "1L volume")
    assert tuple(px.anomaly_share_gate(rows).first()) == (30_000, 2000, True)
    assert tuple(px.anomaly_share_gate(rows, 0.05).first()) == (30_000, 2000, False)
    assert px.anomaly_share_gate(rows.limit(0)).first().passes


def test_altman_score(spark):
    fields = dict(ticker="A", period_end_date=D(2024, 1, 2), report_type="FY", current_assets=5.0,
                  current_liabilities=3.0, retained_earnings=4.0, ebit=2.0, revenue=10.0, total_assets=20.0,
                  total_liabilities=8.0, shares_outstanding=2.0)
    row = [tuple(fields.get(c) for c in SCHEMAS["fundamentals"].fieldNames())]
    scores = fund.altman_z(spark.createDataFrame(row, SCHEMAS["fundamentals"]), bars(spark, [("A", D(2024, 1, 2), 6.0)]))
    # (1.2 x 2 + 1.4 x 4 + 3.3 x 2 + 10) / 20 + 0.6 x 12 / 8
    assert [round(r.z_score, 10) for r in scores.collect()] == [2.13]


def test_scan_prices_bounds_inclusive(spark):
    o = bars(spark, [("A", D(2024, 1, d), float(d)) for d in range(1, 6)]
             + [("B", D(2024, 1, 3), 9.0)])
    got = px.scan_prices(o, ["A"], "2024-01-02", "2024-01-04").collect()
    assert sorted((r.date.day, r.symbol, r.close) for r in got) == [
        (2, "A", 2.0), (3, "A", 3.0), (4, "A", 4.0)]


def test_landed_files_round_trip(spark, sf_small, scratch):
    import os
    from tickerforge.sources import landing
    from tickerforge.sources.tables import TableSet as TS
    bars_landed = TS(spark, sf_small).bar_batches
    out = os.path.join(scratch, "bars")
    bars_landed.drop("seq").write.partitionBy("ticker").json(out)
    back = landing.read_price_payloads(spark, out)
    cols = [c for c in bars_landed.columns if c != "seq"]
    assert sorted(map(tuple, back.select(*cols).fillna(-1).fillna("").collect()),
                  key=str) == sorted(map(tuple, bars_landed.select(*cols).fillna(-1)
                                         .fillna("").collect()), key=str)
    assert back.filter(F.col("seq").isNull()).count() == 0


def _ledger(spark, lines, file_name="acct/acct_2024.tsv"):
    # Invented export lines, made up for the test.
    rows = [("acct", file_name, i + 1, text.encode("latin-1")) for i, text in enumerate(lines)]
    from tickerforge.sources.tables import LEDGER_LINES
    return spark.createDataFrame(rows, LEDGER_LINES)


def test_fiscal_year_wins_shared_period_end(spark):
    end = D(2023, 12, 29)
    f = fundamentals_rows(spark, [
        {"ticker": "A", "period_end_date": end, "report_type": "Q4", "shares_outstanding": 10.0,
         "net_income": 5.0},
        {"ticker": "A", "period_end_date": end, "report_type": "FY", "shares_outstanding": 10.0,
         "net_income": 20.0},
    ])
    o = bars(spark, [("A", end, 4.0)])
    row = fund.latest_market_cap(fund.fundamental_ratios(f, o)).collect()[0]
    assert row.report_type == "FY" and row.pe_ratio == pytest.approx(2.0)


def test_statement_rejects_and_empty_high_water_mark(spark):
    from tickerforge.sources.tables import STATEMENTS, empty_table
    rows = [(1, "income", "AAA", "2023-12-31", None, "FY", "USD") + (1.0,) * 16,
            (2, "balance", "AAA", "2023-12-31", None, "FY", "USD") + (1.0,) * 16,
            (3, "income", "BBB", "2023-12-31", None, "FY", "USD") + (1.0,) * 16]
    st = spark.createDataFrame(rows, STATEMENTS)
    merged = fund.merge_statements(st)
    assert merged.count() == 0
    assert sorted(r.ticker for r in fund.statement_rejects(st, merged).collect()) == ["AAA", "BBB"]
    assert px.next_load_date(empty_table(spark, "ohlcv")).collect()[0].next_date == D(2015, 1, 1)


def test_listing_and_name_payloads_round_trip(spark, sf_small, scratch):
    import json
    import os
    from tickerforge.sources import landing
    from tickerforge.sources.tables import TableSet as TS
    listings = TS(spark, sf_small).listings
    out = os.path.join(scratch, "listing")
    listings.drop("seq").write.json(out)
    back = landing.read_ticker_listing(spark, out)
    cols = [c for c in listings.columns if c != "seq"]
    def key(row):
        return tuple(str(v) for v in row)

    assert sorted(map(tuple, back.select(*cols).collect()), key=key) == sorted(
        map(tuple, listings.select(*cols).collect()), key=key)
    # Name payloads: present, JSON null, and absent (invented test payloads).
    names = os.path.join(scratch, "names")
    for ticker, payload in (("AAA", {"name": "Alpha"}), ("BBB", {"name": None}),
                            ("CCC", {"ticker": "ccc"})):
        os.makedirs(os.path.join(names, f"ticker={ticker}"))
        with open(os.path.join(names, f"ticker={ticker}", "meta.json"), "w") as fh:
            json.dump(payload, fh)
    got = {r.ticker: r.company_name for r in landing.read_company_names(spark, names).collect()}
    assert got == {"AAA": "Alpha", "BBB": None, "CCC": ""}


def _symbols(spark, rows):
    return spark.createDataFrame(rows, SYMBOLS)


def test_adr_registration_rename_and_reinstatement(spark):
    from tickerforge.sources.tables import ADR_WHITELIST, EXCLUDED_TICKERS, STOCKS
    sym = _symbols(spark, [("OLD", "Old Co", "NYSE", "stock", 0, None, None, 1, D(2024, 1, 1))])
    stocks = spark.createDataFrame([("OLD", "Old Co", "Tools", "Industrials", "NYSE")], STOCKS)
    whitelist = spark.createDataFrame([], ADR_WHITELIST)
    adrs = spark.createDataFrame(
        [("ADRX", "Foreign Works", "Sweden", "Aerospace", "notes"),
         ("OLD", "Old Co again", "Norway", "Energy", "dup")],
        "ticker string, company_name string, country string, sector string, notes string")
    out = uv.register_adrs(whitelist, sym, stocks, adrs)
    new_stock = {r.ticker: r for r in out["stocks"].collect()}
    assert new_stock["ADRX"].industry == "Aerospace" and new_stock["ADRX"].exchange == "OTC"
    assert new_stock["OLD"].company_name == "Old Co"   # existing rows stay
    assert {r.ticker for r in out["adr_whitelist"].collect()} == {"ADRX", "OLD"}
    new_sym = {r.ticker: r for r in out["symbols"].collect()}
    assert new_sym["ADRX"].is_active == 1 and new_sym["ADRX"].asset_type == "stock"

    renames = spark.createDataFrame([("OLD", "NEW")], "old_ticker string, new_ticker string")
    renamed = uv.rename_tickers({"symbols": sym, "stocks": stocks}, renames)
    assert [r.ticker for r in renamed["symbols"].collect()] == ["NEW"]
    assert [r.ticker for r in renamed["stocks"].collect()] == ["NEW"]

    excluded = spark.createDataFrame([("GONE", "manual", D(2024, 1, 1)),
                                      ("KEEP", "manual", D(2024, 1, 1))], EXCLUDED_TICKERS)
    back = spark.createDataFrame([("GONE", "Gone Co", "Tools", "Industrials", "NYSE")], STOCKS)
    out = uv.reinstate_tickers(excluded, stocks, back)
    assert [r.ticker for r in out["excluded_tickers"].collect()] == ["KEEP"]
    assert {r.ticker for r in out["stocks"].collect()} == {"OLD", "GONE"}


def test_quarantine_removes_rows_and_deactivates(spark):
    from tickerforge.sources.tables import EXCLUDED_TICKERS, STOCKS
    sym = _symbols(spark, [("BAD", "Bad Co", "NYSE", "stock", 0, None, None, 1, D(2024, 1, 1)),
                           ("OK", "Ok Co", "NYSE", "stock", 0, None, None, 1, D(2024, 1, 1))])
    stocks = spark.createDataFrame([("BAD", "Bad Co", "a", "b", "NYSE"),
                                    ("OK", "Ok Co", "a", "b", "NYSE")], STOCKS)
    o = bars(spark, [("BAD", D(2024, 1, 5), 1.0), ("BAD", D(2024, 1, 6), 1.0),
                     ("OK", D(2024, 1, 5), 1.0)])
    bad = uv.weekend_bar_tickers(o)
    assert [(r.ticker, r.end_date) for r in bad.collect()] == [("BAD", D(2024, 1, 5))]
    tables = {"symbols": sym, "stocks": stocks, "ohlcv": o,
              "excluded_tickers": spark.createDataFrame([], EXCLUDED_TICKERS)}
    out = uv.quarantine_tickers(tables, bad, "corrupt_weekend_data")
    assert {r.ticker for r in out["ohlcv"].collect()} == {"OK"}
    assert {r.ticker for r in out["stocks"].collect()} == {"OK"}
    assert [(r.ticker, r.reason) for r in out["excluded_tickers"].collect()] == [
        ("BAD", "corrupt_weekend_data")]
    got = {r.ticker: (r.is_active, r.end_date) for r in out["symbols"].collect()}
    assert got == {"BAD": (0, D(2024, 1, 5)), "OK": (1, None)}
