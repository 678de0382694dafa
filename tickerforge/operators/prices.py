"""Stored-bar maintenance: validation, promotion, backfill and audits.

Promotion is an idempotent upsert on ``(ticker, trade_date)``.  The anomaly
gate is a one-row aggregate that is joined to the batch rather than
collected, so the decision to promote is made inside the plan and the job
stays one lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.operators.keyed import duplicate_keys, latest_by
from tickerforge.sources.bars import (
    BAR_COLUMNS, DEFAULT_END, DEFAULT_START, normalise_landed_bars, read_price_bars, validation_batch,
)

MAX_ANOMALY_SHARE = 0.1
MAX_ANOMALIES = 1000


def anomaly_flag(close="close", high="high", low="low", volume="volume"):
    """Close <= 0, high < low, close > 2 x high or volume < 0; a comparison
    with NULL is not an anomaly."""
    c, h, lo, v = F.col(close), F.col(high), F.col(low), F.col(volume)
    tests = [c <= 0, h < lo, c > F.lit(2) * h, v < 0]
    flag = F.lit(False)
    for t in tests:
        flag = flag | F.coalesce(t, F.lit(False))
    return flag


def validate_prices(batch: DataFrame, max_anomalies: int = MAX_ANOMALIES) -> DataFrame:
    """One row: total rows, keys held by more than one row, anomalous rows,
    and whether the batch passes the anomaly limit."""
    totals = batch.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(anomaly_flag()).alias("anomalies"),
    )
    dups = duplicate_keys(batch, ["ticker", "trade_date"]).agg(
        F.count(F.lit(1)).alias("duplicate_keys")
    )
    return totals.crossJoin(dups).select(
        "total_rows", "duplicate_keys", "anomalies",
        (F.col("anomalies") <= max_anomalies).alias("passes"),
    )


def price_batch_validation(landed: DataFrame, max_anomalies: int = MAX_ANOMALIES) -> DataFrame:
    return validate_prices(validation_batch(landed), max_anomalies)


def duplicated_batch_keys(landed: DataFrame) -> DataFrame:
    """The duplicated ``(ticker, trade_date)`` keys of a landed batch, with counts."""
    return duplicate_keys(validation_batch(landed), ["ticker", "trade_date"])


def staged_batch(landed: DataFrame, start: dt.date | str | None = DEFAULT_START,
                 end: dt.date | str | None = DEFAULT_END) -> DataFrame:
    """The landed bar with the largest ``seq`` for each key, with the number of
    landed rows and of anomalous ones behind it.

    One pass over the batch gives both the bars and what judges them. The
    counts are columns, so they stay exact when a task has to run again.
    ``inside`` tells whether the date lies between ``start`` and ``end``.
    """
    dated = normalise_landed_bars(landed).filter(F.col("trade_date").isNotNull())
    payload = F.struct("seq", *[c for c in BAR_COLUMNS if c not in ("ticker", "trade_date")])
    keys = dated.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(anomaly_flag("price_close", "price_high", "price_low", "volume")).alias("anomalous_rows"),
        F.max_by(payload, "seq").alias("bar"))
    inside = F.lit(True)
    for bound, test in ((start, "__ge__"), (end, "__le__")):
        if bound is not None:
            inside = inside & getattr(F.col("trade_date"), test)(F.lit(bound).cast("date"))
    return keys.select("ticker", "trade_date", "bar.*", "landed_rows", "anomalous_rows", inside.alias("inside"))


def staged_validation(staged: DataFrame, max_anomalies: int = MAX_ANOMALIES) -> DataFrame:
    """What ``price_batch_validation`` says of a landed batch, from its ``staged_batch``."""
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0).cast("long"))

    return staged.agg(
        total("landed_rows").alias("total_rows"), F.count_if(F.col("landed_rows") > 1).alias("duplicate_keys"),
        total("anomalous_rows").alias("anomalies")).withColumn("passes", F.col("anomalies") <= max_anomalies)


def admitted_bars(bars: DataFrame, max_anomalies: int = MAX_ANOMALIES,
                  gate: DataFrame | None = None) -> DataFrame:
    """Normalised ``bars`` reduced to the largest ``seq`` per key, or no row
    if more than ``max_anomalies`` of them are anomalous.  ``gate`` may supply
    that decision instead, as a one-row frame with a boolean ``passes``.
    ``seq`` stays, as the order of arrival."""
    if gate is None:
        gate = bars.agg(
            (F.count_if(anomaly_flag("price_close", "price_high", "price_low", "volume"))
             <= max_anomalies).alias("passes")
        )
    latest = latest_by(bars, ["ticker", "trade_date"], F.col("seq"), columns=["seq", *BAR_COLUMNS])
    return (
        latest.crossJoin(F.broadcast(gate.select(F.col("passes").alias("_pass"))))
        .filter(F.col("_pass"))
        .select("seq", *BAR_COLUMNS)
    )


def promote_prices(
    ohlcv: DataFrame,
    bars: DataFrame,
    max_anomalies: int = MAX_ANOMALIES,
    gate: DataFrame | None = None,
) -> DataFrame:
    """Next ``ohlcv`` after promoting normalised ``bars`` (keyed by ``seq``).

    An admitted bar replaces the stored row in every value column, NULLs
    included; see ``admitted_bars``.  Promoting again changes nothing.
    """
    admitted = admitted_bars(bars, max_anomalies, gate)
    kept = ohlcv.join(admitted.select("ticker", "trade_date"), ["ticker", "trade_date"],
                      "left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(admitted.select(*BAR_COLUMNS))


def anomaly_share_gate(bars: DataFrame, max_share: float = MAX_ANOMALY_SHARE) -> DataFrame:
    """One row on normalised ``bars``: their number, the anomalous ones, and
    whether these stay within ``max_share``, so that a load is judged alike at
    every size."""
    flag = anomaly_flag("price_close", "price_high", "price_low", "volume")
    return bars.agg(F.count(F.lit(1)).alias("bars"), F.count_if(flag).alias("anomalies")).withColumn(
        "passes", F.col("anomalies") <= F.col("bars") * F.lit(max_share))


def batch_gate(landed: DataFrame, max_anomalies: int = MAX_ANOMALIES) -> DataFrame:
    """One row: whether a landed batch stays within ``max_anomalies``, repeats counted."""
    return validation_batch(landed).agg((F.count_if(anomaly_flag()) <= max_anomalies).alias("passes"))


def price_promotion(ohlcv: DataFrame, landed: DataFrame,
                    max_anomalies: int = MAX_ANOMALIES) -> DataFrame:
    """Promote the whole landed batch, gated on its number of anomalies."""
    bars, _ = read_price_bars(landed)
    return promote_prices(ohlcv, bars, gate=batch_gate(landed, max_anomalies))


def backfill_bars(landed: DataFrame, tickers: Iterable[str] | DataFrame, start: dt.date | str | None,
                  end: dt.date | str | None, ranges: DataFrame | None = None,
                  max_anomalies: int = MAX_ANOMALIES) -> DataFrame:
    """The landed bars that a backfill of ``tickers`` between ``start`` and
    ``end`` (inclusive) puts in place; the gate counts the deduplicated bars.
    ``ranges(ticker, first_day, last_day)`` narrows it further; those of a
    ticker must not overlap."""
    bars, _ = read_price_bars(landed, tickers, start, end)
    if ranges is not None:
        inside = (F.col("bar.ticker") == F.col("hole.ticker")) & F.col("trade_date").between(
            F.col("first_day"), F.col("last_day"))
        bars = bars.alias("bar").join(ranges.alias("hole"), inside, "left_semi")
    deduped = latest_by(bars, ["ticker", "trade_date"], F.col("seq"),
                        columns=["seq", *BAR_COLUMNS])
    return admitted_bars(deduped, max_anomalies)


def next_load_date(ohlcv: DataFrame, empty_start: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """The day after the newest stored bar of any ticker; ``empty_start``
    when the table is empty."""
    return ohlcv.agg(
        F.coalesce(F.date_add(F.max("trade_date"), 1), F.lit(empty_start)).alias("next_date")
    )


def delete_date_range(table: DataFrame, start: dt.date | str, end: dt.date | str,
                      date_col: str = "trade_date") -> DataFrame:
    """Rows outside ``[start, end]``; NULL dates are kept."""
    d = F.col(date_col)
    inside = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return table.filter(~F.coalesce(inside, F.lit(False)))


def default_closed_dates(spark, start="2019-01-01", end="2024-12-31",
                         holidays=("2019-01-01", "2020-01-01", "2021-01-01",
                                   "2022-12-26", "2023-12-25", "2024-12-25")) -> DataFrame:
    """Every Saturday and Sunday in ``[start, end]`` plus the given holidays,
    generated by Spark from a date sequence."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d")
    )
    weekends = days.filter(F.dayofweek("d").isin(1, 7))
    extra = spark.createDataFrame([(h,) for h in holidays], "d string").select(
        F.col("d").cast("date").alias("d"))
    return weekends.unionByName(extra).distinct()


def closed_market_rows(table: DataFrame, closed_dates: DataFrame) -> DataFrame:
    """Bars dated on a closed-market day.  The calendar is bounded by its
    date span (a few hundred rows per year), so it is broadcast."""
    days = closed_dates.select(F.col(closed_dates.columns[0]).alias("trade_date"))
    return table.join(F.broadcast(days), "trade_date", "left_semi").select(
        "ticker", "trade_date", "price_close")


def daily_coverage(table: DataFrame, since: dt.date | str = "2024-01-01") -> DataFrame:
    """Distinct tickers per trade date on or after ``since``."""
    return (
        table.filter(F.col("trade_date") >= F.lit(since).cast("date"))
        .groupBy("trade_date")
        .agg(F.countDistinct("ticker").alias("tickers"))
    )


def bad_close_sample(ohlcv: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` bars with a zero or NULL close by ticker and date.
    The limit is the report's purpose; Spark plans it as a top-k per
    partition followed by a final merge."""
    bad = ohlcv.filter(F.col("price_close").isNull() | (F.col("price_close") == 0))
    return bad.orderBy("ticker", "trade_date").limit(n).select(
        "ticker", "trade_date", "price_close", "volume")


def last_trade_report(symbols: DataFrame, ohlcv: DataFrame,
                      cutoff: dt.date | str = "2024-12-02") -> DataFrame:
    """Active symbols whose newest bar precedes ``cutoff`` or is missing,
    newest first and missing last."""
    last = ohlcv.groupBy("ticker").agg(F.max("trade_date").alias("last_trade_date"))
    active = symbols.filter(F.col("is_active") == 1).select("ticker", "company_name", "asset_type")
    rows = active.join(last, "ticker", "left").filter(
        F.col("last_trade_date").isNull()
        | (F.col("last_trade_date") < F.lit(cutoff).cast("date"))
    )
    return rows.orderBy(F.col("last_trade_date").desc_nulls_last(), "ticker")


def price_targets(symbols: DataFrame, loaded_on: dt.date | str | None = None,
                  asset_type: str | None = None) -> DataFrame:
    """Symbols to download: active non-index ones, or a backfill cohort by
    load date and/or type (the active test is then not applied)."""
    if loaded_on is None and asset_type is None:
        cond = (F.col("is_active") == 1) & F.col("asset_type").isNotNull() & (
            F.col("asset_type") != "index")
    else:
        cond = F.lit(True)
        if loaded_on is not None:
            cond = cond & (F.col("date_loaded") == F.lit(loaded_on).cast("date"))
        if asset_type is not None:
            cond = cond & (F.col("asset_type") == asset_type)
    return symbols.filter(cond).select("ticker", "company_name", "asset_type")


def symbols_without_prices(symbols: DataFrame, ohlcv: DataFrame,
                           since: dt.date | str | None = None) -> DataFrame:
    """Symbols with no bars at all, or none after ``since``."""
    bars = ohlcv.select("ticker", "trade_date")
    if since is not None:
        bars = bars.filter(F.col("trade_date") > F.lit(since).cast("date"))
    return symbols.join(bars.select("ticker").distinct(), "ticker", "left_anti").select("ticker", "asset_type", "is_active")


def bars_for_symbols_report(symbols: DataFrame, ohlcv: DataFrame,
                            since: dt.date | str | None = None) -> DataFrame:
    """Counts of symbols without prices by asset type and active flag."""
    return symbols_without_prices(symbols, ohlcv, since).groupBy(
        "asset_type", "is_active").agg(F.count(F.lit(1)).alias("n"))


def scan_prices(ohlcv: DataFrame, tickers: Iterable[str] | DataFrame,
                start: dt.date | str | None = None, end: dt.date | str | None = None
                ) -> DataFrame:
    """``(date, symbol, close)`` for a ticker set, both bounds inclusive.
    A literal list becomes an ``IN`` filter pushed to the scan; a ticker
    DataFrame is applied as a semi-join."""
    rows = ohlcv
    if isinstance(tickers, DataFrame):
        rows = rows.join(tickers.select(F.col(tickers.columns[0]).alias("ticker")),
                         "ticker", "left_semi")
    else:
        rows = rows.filter(F.col("ticker").isin(list(tickers)))
    if start is not None:
        rows = rows.filter(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("trade_date") <= F.lit(end).cast("date"))
    return rows.select(F.col("trade_date").alias("date"), F.col("ticker").alias("symbol"),
                       F.col("price_close").alias("close"))


def lookup_rows(table: DataFrame, tickers: Iterable[str] | None = None,
                where: str | None = None, order_by: Iterable[str] = ("ticker",)) -> DataFrame:
    """Ad hoc inspection of any keyed table by ticker and/or a SQL predicate
    (type, flag, load date, missing field ...), sorted for reading."""
    rows = table
    if tickers is not None:
        rows = rows.filter(F.col("ticker").isin(list(tickers)))
    if where:
        rows = rows.filter(where)
    return rows.orderBy(*order_by)
