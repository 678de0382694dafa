"""Master-table operators on small tables with results worked out by hand.

All companies and tickers are made up for these tests.
"""

import datetime as dt

import pytest

from tickerforge.operators import universe as uv
from tickerforge.sources.tables import SCHEMAS

TODAY = dt.date(2025, 1, 2)
OLD = dt.date(2020, 6, 30)


@pytest.fixture(scope="module")
def table(spark):
    """Builds rows of a stored table; columns that a row leaves out are NULL."""

    def build(name, *rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    return build


def found(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_sync_deactivates_vanished_and_inserts_new(table):
    symbols = table("symbols", {"ticker": "GONE", "is_active": 1}, {"ticker": "OPEN"},
                    {"ticker": "OFF", "is_active": 0}, {"ticker": "gone2"})
    listings = table(
        "listings", {"seq": 1, "ticker": "OPEN"}, {"seq": 2, "ticker": "OFF"}, {"seq": 3},
        {"seq": 5, "ticker": "NEW", "name": "Later", "assetType": "Stock"},
        {"seq": 4, "ticker": "NEW", "name": " First ", "assetType": "Fund"}, {"seq": 6, "ticker": "GONE2", "assetType": "ETF"})
    assert found(uv.sync_listing(symbols, listings), "ticker", "company_name", "asset_type", "is_etf", "is_active") == {
        ("GONE", None, None, None, 0), ("OPEN", None, None, None, 1), ("OFF", None, None, None, 0),
        ("gone2", None, None, None, 0), ("NEW", " First ", "fund", 0, 1), ("GONE2", None, "etf", None, 1)}


def test_delistings_set_flag_and_end_date(table):
    symbols = table("symbols", *[{"ticker": t, "is_active": a, "end_date": OLD} for t, a in (
        ("A", 1), ("B", 0), ("C", 0), ("D", 1), ("E", None), ("F", 1))])
    listings = table(
        "listings", {"seq": 1, "ticker": "A", "isActive": False, "endDate": "2024-05-01"},
        {"seq": 2, "ticker": "B", "isActive": False, "endDate": "2024-05-01"},
        {"seq": 3, "ticker": "C", "isActive": False, "endDate": "soon"},
        {"seq": 4, "ticker": "D", "isActive": None, "endDate": "2024-05-01"},
        {"seq": 5, "ticker": "E", "isActive": False, "endDate": "2024-05-01"})
    may = dt.date(2024, 5, 1)
    assert found(uv.apply_delistings(symbols, listings, TODAY), "ticker", "is_active", "end_date") == {
        ("A", 0, TODAY), ("B", 0, may), ("C", 0, OLD), ("D", 1, OLD), ("E", 0, may), ("F", 1, OLD)}


def test_stock_upsert_overwrites_with_the_latest_equity_quote(table):
    stocks = table("stocks", {"ticker": "A", "company_name": "Old", "industry": "Steel", "sector": "Metal"},
                   {"ticker": "B", "company_name": "Stays"}, {"ticker": "C", "company_name": "Fund now"})
    meta = table(
        "company_meta", {"seq": 1, "ticker": "A", "source": "quote", "quoteType": "EQUITY", "longName": "Early"},
        {"seq": 2, "ticker": "A", "source": "quote", "quoteType": "EQUITY", "longName": "", "shortName": "Short", "industry": " "},
        {"seq": 3, "ticker": "C", "source": "quote", "quoteType": "EQUITY", "longName": "Was equity"},
        {"seq": 4, "ticker": "C", "source": "quote", "quoteType": "ETF", "longName": "Is none"},
        {"seq": 5, "ticker": "N", "source": "quote", "quoteType": "EQUITY"},
        {"seq": 6, "ticker": "W", "source": "quote", "quoteType": "EQUITY", "longName": "New"})
    after, rejects = uv.upsert_stocks(stocks, uv.stock_batch(meta))
    expected = {("A", "Short", " ", None), ("B", "Stays", None, None), ("C", "Fund now", None, None), ("W", "New", None, None)}
    assert found(after, "ticker", "company_name", "industry", "sector") == expected
    assert found(rejects, "ticker", "reason") == {("N", "null_company_name")}
    again, _ = uv.upsert_stocks(after, uv.stock_batch(meta))
    assert found(again, "ticker", "company_name", "industry", "sector") == expected


def test_only_missing_names_are_filled(table):
    symbols = table("symbols", {"ticker": "A"}, {"ticker": "B", "company_name": ""}, {"ticker": "C"}, {"ticker": "D"})
    meta = table(
        "company_meta", {"seq": 1, "ticker": "A", "source": "quote"}, {"seq": 3, "ticker": "A", "source": "quote", "longName": "Third"},
        {"seq": 2, "ticker": "A", "source": "quote", "longName": "Second"}, {"seq": 4, "ticker": "B", "source": "quote", "longName": "B Co"},
        {"seq": 5, "ticker": "C", "source": "profile", "longName": "No quote"}, {"seq": 6, "ticker": "D", "source": "quote", "longName": ""})
    assert found(uv.fill_names(symbols, uv.quote_names(meta)), "ticker", "company_name", "filled") == {
        ("A", "Second", True), ("B", "", False), ("C", None, False), ("D", "", True)}


def test_classification_from_quote_then_profile(table):
    stocks = table("stocks", *[{"ticker": t, "sector": s, "industry": i} for t, s, i in (
        ("A", None, "Kept"), ("B", "", ""), ("C", None, None), ("D", None, None))])
    meta = table(
        "company_meta", {"seq": 1, "ticker": "A", "source": "quote", "industry": " "},
        {"seq": 2, "ticker": "B", "source": "quote", "industry": "Retail"}, {"seq": 3, "ticker": "C", "source": "quote", "sector": "Quote"},
        {"seq": 4, "ticker": "A", "source": "profile", "profile": [("Banks", "Finance"), ("Other", "Other")]},
        {"seq": 5, "ticker": "B", "source": "profile", "profile": [("Shops", "Trade")]},
        {"seq": 6, "ticker": "C", "source": "profile", "profile": [("Mines", None)]},
        {"seq": 7, "ticker": "D", "source": "profile", "profile": [("Early", "Early")]}, {"seq": 8, "ticker": "D", "source": "profile", "profile": []})
    assert found(uv.enrich_classification(stocks, meta), "ticker", "sector", "industry") == {
        ("A", "Finance", " "), ("B", None, "Retail"), ("C", "Quote", "Mines"), ("D", None, None)}
    assert found(uv.patch_classification(stocks, meta), "ticker", "sector", "industry") == {
        ("A", "Finance", "Banks"), ("B", "", ""), ("C", None, "Mines"), ("D", None, None)}


def test_reconciliation_names_every_disagreement(table):
    symbols = table("symbols", {"ticker": "A", "is_active": 1, "asset_type": "stock"},
                    {"ticker": "B", "is_active": 0, "asset_type": "etf", "company_name": "B"}, {"ticker": "C", "is_active": 1, "company_name": "C"})
    stocks = table("stocks", {"ticker": "O"}, {"ticker": "X"})
    excluded = table("excluded_tickers", {"ticker": "X"}, {"ticker": "B"}, {"ticker": "Z"})
    listings = table("listings", {"seq": 1, "ticker": "B", "assetType": "Stock"}, {"seq": 2, "ticker": "C", "assetType": "Stock"},
                     {"seq": 3, "ticker": "N"}, {"seq": 4})
    meta = table("company_meta", {"seq": 1, "ticker": "A", "source": "quote", "longName": "A Co"})
    assert found(uv.reconcile_tables(symbols, stocks, excluded, listings, meta), "check", "ticker") == {
        ("dropped_listing", "A"), ("new_listing", "N"), ("recoverable_name", "A"), ("type_mismatch", "B"), ("missing_stock_row", "A"),
        ("orphan_stock", "O"), ("orphan_stock", "X"), ("excluded_present", "X"), ("excluded_present", "B")}


def test_constraints_report_keys_names_and_unknown_tickers(table):
    bar = {"ticker": "A", "trade_date": OLD}
    got = uv.check_constraints(
        table("symbols", {"ticker": "A"}, {"ticker": "A"}, {}), table("stocks", {"ticker": "S"}),
        table("excluded_tickers", {"ticker": "E"}), table("ohlcv", bar, bar, {"ticker": "A"}, {"ticker": "U", "trade_date": OLD}))
    assert found(got, "table_name", "check", "ticker", "trade_date", "n") == {
        ("symbols", "duplicate_key", "A", None, 2), ("symbols", "null_key", None, None, 1), ("stocks", "null_name", "S", None, 1),
        ("ohlcv", "duplicate_key", "A", OLD, 2), ("ohlcv", "null_key", None, None, 1), ("ohlcv", "missing_symbol", "U", None, 1)}


def test_universe_takes_us_exchanges_indices_and_recent_delistings(table):
    def row(seq, ticker, exchange="NYSE", kind="Stock", active=True, end=None, name=" Co "):
        return {"seq": seq, "ticker": ticker, "exchange": exchange, "assetType": kind, "isActive": active, "endDate": end, "name": name}

    listings = table(
        "listings", row(2, "AB", name="Later"), row(1, "AB"), row(3, "LON", "LSE"), row(4, "IDX", "LSE", "INDEX"),
        row(5, "OLD", active=False, end="2014-12-31"), row(6, "NEW", active=False, end="2015-01-01"),
        row(7, "BAD", active=False, end="?"), row(8, "FND", "BATS", "ETF", active=None, end="2020-01-01"))
    assert found(uv.build_universe(listings), "ticker", "company_name", "asset_type", "end_date", "is_active", "is_etf") == {
        ("AB", "Co", "stock", None, 1, 0), ("IDX", "Co", "index", None, 1, 0),
        ("NEW", "Co", "stock", dt.date(2015, 1, 1), 0, 0), ("FND", "Co", "etf", None, 1, 1)}


def test_orphans_are_excluded_or_restored(table):
    stocks = table("stocks", *[{"ticker": t, "company_name": t} for t in ("AB-P", "AB-PC", "AB-W", "ABCDE", "ABCD", "KNOWN", "PASTX", "ab-p")])
    symbols = table("symbols", {"ticker": "KNOWN"}, {"ticker": "PASTX"})
    excluded = table("excluded_tickers", {"ticker": "PASTX", "reason": "orphaned_share_class"}, {"ticker": "AB-W", "reason": "other"})
    out = uv.quarantine_orphans(stocks, symbols, excluded, TODAY)
    junk, share = "orphaned_junk_pattern", "orphaned_share_class"
    assert found(out["orphans"], "ticker", "reason") == {("AB-P", junk), ("AB-PC", junk), ("AB-W", junk), ("ABCDE", share)}
    assert found(out["excluded_tickers"], "ticker", "reason") == {
        ("AB-P", junk), ("AB-PC", junk), ("AB-W", "other"), ("ABCDE", share), ("PASTX", share)}
    assert found(out["stocks"], "ticker") == {("ABCD",), ("KNOWN",), ("ab-p",)}
    back = uv.restore_orphans(out["stocks"], symbols, out["excluded_tickers"], TODAY)
    assert found(back, "ticker", "company_name", "asset_type", "is_etf", "is_active", "date_loaded") == {
        ("ABCD", "ABCD", "stock", 0, 1, TODAY), ("ab-p", "ab-p", "stock", 0, 1, TODAY)}


def test_etfs_are_told_by_name_or_list(table):
    names = {"A": "World ETF Trust", "B": "Gold etf", "C": "GoldETF ", "D": "Betfair", "E": None, "F": "Plain"}
    symbols = table("symbols", *[{"ticker": t, "company_name": n, "asset_type": "stock"} for t, n in names.items()],
                    {"ticker": "G", "company_name": "Some ETF", "asset_type": "fund"})
    etf, stock = ("etf", 1), ("stock", None)
    assert found(uv.relabel_etfs(symbols, ["F"]), "ticker", "asset_type", "is_etf") == {
        ("A", *etf), ("B", *etf), ("C", *stock), ("D", *stock), ("E", *stock), ("F", *etf), ("G", "fund", None)}


def test_missing_indices_are_seeded_once(table):
    symbols = table("symbols", {"ticker": "HAVE", "asset_type": "index"})
    listings = table("listings", {"seq": 2, "ticker": "IDX", "name": "Late", "assetType": "index"}, {"seq": 1, "ticker": "IDX", "name": " Idx ", "assetType": "INDEX"},
                     {"seq": 3, "ticker": "HAVE", "assetType": "index"}, {"seq": 4, "ticker": "S", "assetType": "Stock"})
    seeded = uv.seed_indices(symbols, listings, TODAY)
    assert found(seeded, "ticker", "company_name", "asset_type", "is_etf", "is_active", "date_loaded") == {("IDX", "Idx", "index", 0, 1, TODAY)}
    assert found(uv.index_placeholder_mapping(seeded), "index_ticker", "etf_ticker") == {("IDX", None)}
    assert uv.seed_indices(uv.append_symbols(symbols, seeded), listings, TODAY).count() == 0


def test_unclassified_stocks_are_purged_by_mode(table):
    stocks = table("stocks", {"ticker": "A", "industry": "I", "sector": "S"}, {"ticker": "B", "industry": "I", "sector": " "},
                   {"ticker": "C", "industry": "\t"}, {"ticker": "D"})
    symbols = table("symbols", {"ticker": "A"}, {"ticker": "B"}, {"ticker": "C"})
    excluded = table("excluded_tickers", {"ticker": "D", "reason": "earlier"})
    daily = uv.purge_unclassified(stocks, symbols, excluded, "daily", TODAY)
    assert found(daily["purged"], "ticker", "in_symbols") == {("C", True), ("D", False)}
    assert found(daily["symbols"], "ticker") == found(daily["stocks"], "ticker") == {("A",), ("B",)}
    assert found(daily["excluded_tickers"], "ticker", "reason") == {("D", "earlier"), ("C", "no_industry_data")}
    first = uv.purge_unclassified(stocks, symbols, excluded, "first_load", TODAY)
    assert found(first["purged"], "ticker") == {("B",), ("C",), ("D",)}
    assert found(first["excluded_tickers"], "ticker") == {("D",)}


def test_vendor_merge_keeps_one_row_per_ticker(spark):
    base = spark.createDataFrame([("AA", "Base", "stock"), ("BB", "Only base", "etf"), ("CC", "Bond", "bond")],
                                 "ticker string, company_name string, asset_type string")
    other = spark.createDataFrame([("aa", "lower", "etf", "S"), ("AA", "Upper", "etf", None), ("bb", None, None, None)],
                                  "ticker string, company_name string, asset_type string, sector string")
    out = uv.merge_vendor_metadata(base, other)
    assert found(out["merged"], "ticker", "company_name", "asset_type", "sector") == {
        ("AA", "Upper", "stock", None), ("BB", "Only base", "etf", None)}
    assert found(out["missing"], "ticker") == {("AA",), ("BB",)}
