"""Nothing is lost on the way: landed rows, histories, limits and keys.

All rows are made up for these tests.
"""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickerforge.operators import orders as od
from tickerforge.operators import universe as uv
from tickerforge.plans import jobs, master
from tickerforge.sources.bars import read_price_bars
from tickerforge.sources.landing import read_price_payloads
from tickerforge.sources.tables import SCHEMAS, TableSet, table_exists


def test_every_landed_bar_is_kept(spark, tmp_path):
    folder = tmp_path / "ticker=AAA"
    folder.mkdir()
    days = [f"2024-03-{d:02d}T00:00:00.000Z" for d in range(1, 29)]
    (folder / "bars.json").write_text("\n".join(json.dumps({"date": d, "close": i + 1.0}) for i, d in enumerate(days)))
    landed = read_price_payloads(spark, str(tmp_path))
    seqs = [r.seq for r in landed.sort("date").collect()]
    assert seqs == sorted(set(seqs)) and len(seqs) == len(days)
    assert read_price_bars(landed)[0].count() == len(days)


def test_one_limit_leaves_the_other_frequency_whole(spark, sf_small):
    full = jobs.fundamentals_refresh_job(spark, sf_small)["fundamentals"]
    cut = jobs.fundamentals_refresh_job(spark, sf_small, limit_quarterly=2)["fundamentals"]
    yearly = F.col("report_type") == "FY"
    assert cut.filter(yearly).count() == full.filter(yearly).count() > 0
    assert cut.filter(~yearly).count() < full.filter(~yearly).count()


def test_first_load_keeps_delisted_prices_and_later_bars(spark, sf_mid):
    out = jobs.initial_load_job(spark, sf_mid)
    gone = out["symbols"].filter("is_active = 0 and asset_type <> 'index'").select("ticker")
    stored = TableSet(spark, sf_mid).ohlcv.join(gone, "ticker", "left_semi").select("ticker").distinct()
    kept = out["ohlcv"].join(gone, "ticker", "left_semi").select("ticker").distinct()
    assert stored.count() > 0 and stored.join(kept, "ticker", "left_anti").count() == 0


def test_only_a_missing_path_counts_as_an_absent_table(spark, tmp_path):
    assert not table_exists(spark, str(tmp_path), "stocks")
    with pytest.raises(Exception) as error:
        table_exists(spark, "nosuchstore://bucket", "stocks")
    assert not (isinstance(error.value, AnalysisException) and error.value.getCondition() == "PATH_NOT_FOUND")


def test_numbers_print_without_exponent(spark):
    rows = spark.createDataFrame([(12345678.5,), (0.0005,), (2.0,), (0.1,), (-1e-5,)], "x double")
    assert [r[0] for r in rows.select(od.number_text("x")).collect()] == [
        "12345678.5", "0.0005", "2.0", "0.1", "-0.00001"]


def test_renames_change_stored_rows_and_never_collide(spark, sf_mid):
    tables = [spark.createDataFrame([(x,) for x in t], "ticker string") for t in (["AA", "BB", "CC"], ["AA", "DD"])]
    asked = [("AA", " aax "), ("BB", "DD"), ("CC", "NEW"), ("DD", "NEW"), ("ZZ", "YY"), ("BB", None), ("CC", "")]
    got = uv.accepted_renames(tables, spark.createDataFrame(asked, "old_ticker string, new_ticker string"))
    assert [tuple(r) for r in got.collect()] == [("AA", "AAX")]
    changed = master.ticker_renames(spark, sf_mid).collect()
    assert changed and len({(r.table_name, r.new_ticker) for r in changed}) == len(changed)


def test_purge_keeps_the_ending_j(spark):
    symbols = spark.createDataFrame([(t, "Some Co", "X", "stock", 0, None, None, 1, None) for t in
                                     ("AB-J", "AB-K", "J")], SCHEMAS["symbols"])
    none = spark.createDataFrame([], SCHEMAS["excluded_tickers"])
    stocks = spark.createDataFrame([], SCHEMAS["stocks"])
    purged = {fix: {r.ticker for r in uv.purge_symbols(symbols, stocks, none, fix_j=fix)["purged"].collect()}
              for fix in (False, True)}
    assert purged == {False: {"AB-K", "J"}, True: {"AB-J", "AB-K"}}


def test_daily_run_purges_only_new_stocks(spark, sf_small):
    stored = TableSet(spark, sf_small).stocks.select("ticker")
    after = jobs.daily_maintenance_job(spark, sf_small, as_of=dt.date(2025, 1, 2))["stocks"]
    assert stored.join(after, "ticker", "left_anti").count() == 0
