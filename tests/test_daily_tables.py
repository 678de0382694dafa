"""Daily tables that loads append to: what counts, what is read, and the jobs that use them.

All rows that are not read from the test tables are made up.
"""

import datetime as dt
import os
import re

import pytest

from tickerforge.operators import prices as px
from tickerforge.plans import jobs
from tickerforge.sources.daily import DailyTable
from tickerforge.sources.tables import SCHEMAS, TableSet

NAME = "daily_log_returns"


def _returns(spark, rows, seq=None):
    df = spark.createDataFrame(rows, SCHEMAS[NAME])
    return df if seq is None else df.selectExpr("*", f"{seq}L AS seq")


def _set(df):
    return {tuple(r) for r in df.collect()}


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_an_absent_table_has_no_rows(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), NAME, str(tmp_path / "changes"))
    assert table.rows().count() == 0 and table.newest_day() is None


@pytest.mark.parametrize("job", ["promotion", "backfill", "daily"])
def test_loads_that_append_equal_loads_that_write_whole_tables(spark, sf_small, tmp_path, job):
    t = TableSet(spark, sf_small)
    cohort = [r.ticker for r in t.bar_batches.select("ticker").distinct().orderBy("ticker").limit(4).collect()]

    def run(target, changes):
        if job == "promotion":
            return jobs.price_promotion_job(spark, sf_small, target, changes)
        if job == "backfill":
            return jobs.price_backfill_job(spark, sf_small, cohort, "2024-12-16", "2024-12-31", target, changes)
        return jobs.daily_maintenance_job(spark, sf_small, target, changes=changes)

    whole = run(str(tmp_path / "whole"), None)
    for target in ("first", "again"):
        appended = run(str(tmp_path / target), str(tmp_path / "changes"))
        assert _set(appended["ohlcv"]) == _set(whole["ohlcv"])
        assert _set(appended["daily_log_returns"]) == _set(whole["daily_log_returns"])
    assert not (tmp_path / "first" / "ohlcv.parquet").exists()
    written = spark.read.parquet(str(tmp_path / "changes" / "ohlcv")).groupBy("loaded_at").count().collect()
    assert all(r["count"] <= t.bar_batches.count() < t.ohlcv.count() for r in written)


def test_a_staged_batch_is_judged_like_the_landed_one(spark, data_root):
    for scale in ("sf0.01", "odd"):
        landed = TableSet(spark, f"{data_root}/{scale}").bar_batches
        staged = px.staged_batch(landed)
        want = px.price_batch_validation(landed)
        assert _set(px.staged_validation(staged).select(want.columns)) == _set(want)
        assert px.staged_validation(px.staged_batch(landed.limit(0))).first().passes
