"""The master cleanup and the recurring fundamentals load on small tables made up for the tests."""

import datetime as dt

from tickerforge.operators import fundamentals as fund
from tickerforge.operators.keyed import upsert
from tickerforge.plans import jobs
from tickerforge.sources.tables import SCHEMAS, read_table


def put(spark, folder, name, *rows):
    """Write a table from rows that name only the fields that matter."""
    fields = SCHEMAS[name].fieldNames()
    full = [tuple(row.get(f) for f in fields) for row in rows]
    spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_cleanup_settles_every_ticker_and_a_replay_changes_nothing(spark, scratch):
    first, second, third = (f"{scratch}/{n}" for n in ("a", "b", "c"))
    put(spark, first, "symbols", *[dict(ticker=t, company_name=n, asset_type=a, is_active=1) for t, n, a in (
        ("GOOD", "Good Co", "stock"), ("NONE", None, "stock"), ("LONGW", "Warrant", "stock"),
        ("FUND", "A Fund", "mutual fund"), ("BARE", "Bare Co", "stock"), ("DENY", "Denied Co", "stock"))])
    put(spark, first, "stocks", *[dict(ticker=t, company_name=n, industry=i, sector="S", exchange="X") for t, n, i in (
        ("GOOD", "Good Co", "I"), ("NONE", "Found Name", "I"), ("LONGW", "Warrant", "I"), ("BARE", "Bare Co", " "),
        ("DENY", "Denied Co", "I"), ("AB-P", "Preferred", "I"), ("BACK", "Back Co", "I"))])
    put(spark, first, "excluded_tickers", dict(ticker="DENY", reason="manual"), dict(ticker="GONE", reason="old"))
    put(spark, first, "listings", dict(seq=1, ticker="^IX", name=" Index ", assetType="Index"))
    out = jobs.master_cleanup_job(spark, first, second)
    got = {r.ticker: tuple(r)[1:] for r in out["cleanup_report"].collect()}
    assert got == {
        "GOOD": (True, True, True, True, False, None),
        "NONE": (True, True, True, True, False, None),
        "LONGW": (True, True, False, False, True, "orphaned_share_class"),
        "FUND": (True, False, False, False, False, None),
        "BARE": (True, True, False, False, True, "no_industry_data"),
        "DENY": (True, True, False, False, True, "manual"),
        "GONE": (False, False, False, False, True, "old"),
        "AB-P": (False, True, False, False, True, "orphaned_junk_pattern"),
        "BACK": (False, True, True, True, False, None),
        "^IX": (False, False, True, False, False, None)}
    names = {r.ticker: r.company_name for r in read_table(spark, second, "symbols").collect()}
    assert names["NONE"] == "Found Name" and names["^IX"] == "Index"
    assert [tuple(r) for r in read_table(spark, second, "index_mapping").collect()] == [("^IX", None)]
    read_table(spark, first, "listings").write.parquet(f"{second}/listings.parquet")
    jobs.master_cleanup_job(spark, second, third)
    for name in ("symbols", "stocks", "excluded_tickers", "index_mapping"):
        before, after = (sorted(map(str, read_table(spark, f, name).collect())) for f in (second, third))
        assert before == after, name


def test_recurring_fundamentals_load(spark, scratch):
    put(spark, scratch, "stocks", *[dict(ticker=t, company_name=t) for t in ("AA", "BB", "CC", "ADR")])
    put(spark, scratch, "adr_whitelist", dict(ticker="ADR"))
    put(spark, scratch, "ohlcv")
    periods = [("2021-12-31", "FY"), ("2022-12-31", "FY"), ("2022-12-31", "Q4"), ("2022-09-30", "Q3"), ("2022-06-30", "Q2")]
    whole = [("AA", kind, d, p) for kind in fund.KINDS for d, p in periods] + [
        ("ADR", kind, "2022-12-31", "FY") for kind in fund.KINDS]
    rows = whole + [("BB", "income", "2022-12-31", "FY"), ("XX", "income", "2022-12-31", "FY")]
    put(spark, scratch, "statements", *[dict(seq=n, symbol=s, statement=k, date=d, period=p)
                                        for n, (s, k, d, p) in enumerate(rows)])
    out = jobs.fundamentals_maintenance_job(spark, scratch)
    assert {r.ticker: tuple(r)[1:] for r in out["load_report"].collect()} == {
        "AA": ("loaded", 3, dt.date(2022, 12, 31)), "BB": ("failed", 0, None), "CC": ("no_data", 0, None)}
    assert {(r.ticker, r.report_type) for r in out["fundamentals"].collect()} == {
        ("AA", "FY"), ("AA", "Q4"), ("AA", "Q3")}


def test_upsert_matches_missing_keys(spark):
    rows = spark.createDataFrame([("A", None, 1), ("A", 1, 2)], "ticker string, day int, v int")
    again = upsert(rows, rows, ["ticker", "day"])
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.collect()))


def test_single_master_steps_write_their_table_and_replay(spark, scratch):
    source, first, again = (f"{scratch}/{n}" for n in ("source", "first", "again"))
    listings = [dict(seq=1, ticker="OFF", name="Off Co", exchange="NYSE", assetType="Stock", isActive=False, endDate="2024-05-01"),
                dict(seq=2, ticker="NEW", name="New Co", exchange="NYSE", assetType="Stock", isActive=True)]
    quotes = [dict(seq=1, ticker="NEW", source="quote", quoteType="EQUITY", longName="New Co"),
              dict(seq=2, ticker="ANON", source="quote", quoteType="EQUITY")]
    put(spark, source, "symbols", dict(ticker="OFF", company_name="Off Co", asset_type="stock", is_active=1))
    for folder in (source, f"{first}/upsert", f"{first}/delist"):
        put(spark, folder, "listings", *listings)
        put(spark, folder, "company_meta", *quotes)

    day, may = dt.date(2025, 1, 2), dt.date(2024, 5, 1)
    steps = {"upsert": (jobs.symbol_upsert_job, {("OFF", 0, may), ("NEW", 1, None)}, {("OFF", 0, may), ("NEW", 1, None)}),
             # The day of the run counts until a later run finds the listing's own date.
             "delist": (jobs.delisting_job, {("OFF", 0, day)}, {("OFF", 0, may)})}
    for name, (job, expected, replayed) in steps.items():
        job(spark, source, f"{first}/{name}", as_of=day)
        job(spark, f"{first}/{name}", f"{again}/{name}", as_of=day)
        for folder, rows in ((first, expected), (again, replayed)):
            stored = read_table(spark, f"{folder}/{name}", "symbols").select("ticker", "is_active", "end_date")
            assert {tuple(r) for r in stored.collect()} == rows

    jobs.stock_upsert_job(spark, source, f"{first}/upsert")
    jobs.stock_upsert_job(spark, f"{first}/upsert", f"{again}/upsert")
    for folder in (first, again):
        assert [r.ticker for r in read_table(spark, f"{folder}/upsert", "stocks").collect()] == ["NEW"]
        assert [r.ticker for r in read_table(spark, f"{folder}/upsert", "stock_rejects").collect()] == ["ANON"]
