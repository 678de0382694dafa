"""End-to-end jobs: written tables, replays and the streaming ingest."""

import os
import tempfile

from pyspark.sql import functions as F

from tickerforge.operators import prices as px
from tickerforge.plans import jobs
from tickerforge.sources.bars import read_price_bars
from tickerforge.sources.tables import TableSet, read_table
from tickerforge.streaming import price_stream as ps


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def _land_in_parts(spark, data_dir, parts):
    """Write the landed bar table as several files, one per seq bucket, in a
    fresh landing folder (the files are a re-split of the given table)."""
    landing = tempfile.mkdtemp(prefix="tf-landing-")
    bars = TableSet(spark, data_dir).bar_batches
    files = []
    for i in range(parts):
        out = os.path.join(landing, f"part{i}")
        bars.filter(F.col("seq") % parts == i).coalesce(1).write.parquet(out)
        files.append(next(os.path.join(out, f) for f in os.listdir(out)
                          if f.endswith(".parquet")))
    return files


def test_stream_matches_batch_and_survives_restart(spark, sf_small, scratch):
    t = TableSet(spark, sf_small)
    bars, _ = read_price_bars(t.bar_batches, start=None, end=None)
    every = spark.range(1).select(F.lit(True).alias("passes"))
    expected = px.promote_prices(t.ohlcv, bars, gate=every)

    files = _land_in_parts(spark, sf_small, 4)
    # The first run sees two of the four files (newest seq buckets first, so
    # arrival order differs from seq order); the job then restarts.
    landing = tempfile.mkdtemp(prefix="tf-landing-live-")
    for seen in ((3, 1), (2, 0)):
        for i in seen:
            os.symlink(files[i], os.path.join(landing, f"part{i}.parquet"))
        out = jobs.price_stream_job(spark, sf_small, landing, scratch, files_per_trigger=1)
    returns = jobs.ret.log_returns(expected.join(bars.select("ticker"), "ticker", "left_semi"))
    for _ in range(2):
        assert _rows(out["ohlcv"]) == _rows(expected)
        assert _rows(out["daily_log_returns"]) == _rows(returns)
        # Replaying a micro-batch appends copies with the same seq: no change.
        ps.promote_batch(spark.read.parquet(files[0]), sf_small, f"{scratch}/changes")


def test_stream_reads_a_file_a_folder_and_nothing(spark, sf_small, scratch):
    t = TableSet(spark, sf_small)
    expected = _rows(jobs.price_stream_ingest(spark, sf_small))
    assert expected != _rows(t.ohlcv)
    t.ohlcv.write.parquet(f"{scratch}/ohlcv.parquet")
    assert _rows(jobs.price_stream_ingest(spark, scratch)) == _rows(t.ohlcv)
    t.bar_batches.repartition(3).write.parquet(f"{scratch}/bar_batches.parquet")
    assert _rows(jobs.price_stream_ingest(spark, scratch)) == expected
    t.ohlcv.write.parquet(f"{scratch}/none/ohlcv.parquet")
    t.bar_batches.limit(0).write.parquet(f"{scratch}/none/bar_batches.parquet")
    assert _rows(jobs.price_stream_ingest(spark, f"{scratch}/none")) == _rows(t.ohlcv)


def test_promotion_job_writes_and_replays(spark, sf_small, scratch):
    out1, out2 = os.path.join(scratch, "run1"), os.path.join(scratch, "run2")
    jobs.price_promotion_job(spark, sf_small, out1)
    first = read_table(spark, out1, "ohlcv")
    assert first.groupBy("ticker", "trade_date").count().filter("count > 1").count() == 0
    # Replaying the same landed batch on the promoted table changes nothing.
    for name in ("bar_batches",):
        TableSet(spark, sf_small).get(name).write.parquet(os.path.join(out1, f"{name}.parquet"))
    jobs.price_promotion_job(spark, out1, out2)
    assert _rows(read_table(spark, out2, "ohlcv")) == _rows(first)
    validation = read_table(spark, out1, "price_validation").collect()
    assert len(validation) == 1


def test_first_load_and_daily_run_write_tables(spark, sf_small, scratch):
    first = jobs.initial_load_job(spark, sf_small, os.path.join(scratch, "first"))
    symbols = first["symbols"]
    assert symbols.filter(F.col("company_name").isNull()).count() == 0
    assert symbols.groupBy("ticker").count().filter("count > 1").count() == 0
    # Every stored stock row has an industry after the purge.
    stocks = read_table(spark, os.path.join(scratch, "first"), "stocks")
    assert stocks.filter(F.col("industry").isNull() | (F.trim("industry") == "")).count() == 0

    daily = jobs.daily_maintenance_job(spark, sf_small, os.path.join(scratch, "daily"))
    nxt = read_table(spark, os.path.join(scratch, "daily"), "symbols")
    assert nxt.count() == daily["symbols"].count()
    assert nxt.groupBy("ticker").count().filter("count > 1").count() == 0
    returns = read_table(spark, os.path.join(scratch, "daily"), "daily_log_returns")
    assert returns.groupBy("ticker", "trade_date").count().filter("count > 1").count() == 0


def test_fundamentals_refresh_job_is_idempotent(spark, sf_small, scratch):
    out1, out2 = os.path.join(scratch, "f1"), os.path.join(scratch, "f2")
    jobs.fundamentals_refresh_job(spark, sf_small, out1)
    for name in ("statements", "ohlcv"):
        TableSet(spark, sf_small).get(name).write.parquet(os.path.join(out1, f"{name}.parquet"))
    jobs.fundamentals_refresh_job(spark, out1, out2)
    for name in ("fundamentals", "fundamental_ratios", "fundamental_per_share"):
        assert _rows(read_table(spark, out1, name)) == _rows(read_table(spark, out2, name))


def test_every_dialect_runs(spark, sf_small):
    for dialect in range(1, 8):
        out = jobs.convert_ledgers_job(spark, sf_small, dialect=dialect)
        for df in out.values():
            df.write.format("noop").mode("overwrite").save()


def test_fundamentals_refresh_with_request_limits(spark, sf_small):
    full = jobs.fundamentals_refresh_job(spark, sf_small)["fundamentals"]
    daily = jobs.fundamentals_refresh_job(spark, sf_small, limit_annual=1,
                                          limit_quarterly=2)["fundamentals"]
    per = daily.groupBy("ticker").agg(
        F.count_if(F.col("report_type") == "FY").alias("fy"),
        F.count_if(F.col("report_type") != "FY").alias("q")).collect()
    assert per and all(r.fy <= 1 and r.q <= 2 for r in per)
    assert daily.join(full, ["ticker", "period_end_date", "report_type"], "left_anti").count() == 0


def test_order_job_appends_audit_lines(spark, sf_small, scratch):
    log = os.path.join(scratch, "orders.log")
    out = jobs.order_job(spark, sf_small, os.path.join(scratch, "orders"), log, client_id=3)
    n = out["order_tickets"].count()
    tickets = read_table(spark, os.path.join(scratch, "orders"), "order_tickets")
    assert tickets.filter("order_type = 'MKT' AND time_in_force IS NOT NULL").count() == 0
    assert tickets.filter("routing <> 'SMART' OR currency <> 'USD'").count() == 0
    jobs.order_job(spark, sf_small, None, log, client_id=3)
    lines = spark.read.text(log).collect()
    assert len(lines) == 2 * n
    assert all(r.value.startswith("[2025-01-02 09:30:00] ClientID=3 | ") for r in lines)


def test_log_returns_job_writes_table(spark, sf_small, scratch):
    jobs.log_returns_job(spark, sf_small, scratch)
    stored = read_table(spark, scratch, "daily_log_returns")
    assert stored.count() == jobs.ret.log_returns(TableSet(spark, sf_small).ohlcv).count()


def test_backfill_recomputes_cohort_returns(spark, sf_small, scratch):
    # A chosen cohort: the three alphabetically first landed tickers.
    cohort = TableSet(spark, sf_small).bar_batches.select("ticker").distinct().orderBy("ticker").limit(3)
    tickers = [r.ticker for r in cohort.collect()]
    out = jobs.price_backfill_job(spark, sf_small, tickers, "2015-01-01", "2025-01-01", scratch)
    stored = read_table(spark, scratch, "daily_log_returns").filter(F.col("ticker").isin(tickers))
    fresh = jobs.ret.log_returns(out["ohlcv"].filter(F.col("ticker").isin(tickers)))
    assert _rows(stored) == _rows(fresh)
