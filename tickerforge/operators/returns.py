"""Daily log returns, trailing sums and the relative-strength percentile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null


def _valid_closes(ohlcv: DataFrame) -> DataFrame:
    close = nan_to_null("price_close")
    return ohlcv.select("ticker", "trade_date", close.alias("price_close")).filter(
        F.col("price_close").isNotNull() & (F.col("price_close") > 0)
    )


def log_returns(ohlcv: DataFrame) -> DataFrame:
    """``ln(close / previous close)`` per ticker over bars with a positive
    close; missing and non-positive closes are dropped first, so returns bridge
    the gaps and each ticker's first usable bar has none.

    The window is partitioned by ticker: a ticker holds at most one bar per
    calendar day, so a partition is bounded by the history span, not by the
    table size.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("price_close").over(w)
    return (
        _valid_closes(ohlcv)
        .withColumn("log_return", F.ln(F.col("price_close") / prev))
        .filter(F.col("log_return").isNotNull())
        .select("ticker", "trade_date", "log_return")
    )


def returns_of_all_bars(ohlcv: DataFrame) -> DataFrame:
    """A row for each bar, its ``log_return`` NULL where the bar has none: it
    replaces whatever return was stored for the day."""
    return ohlcv.select("ticker", "trade_date").join(log_returns(ohlcv), ["ticker", "trade_date"], "left")


def log_returns_incremental(ohlcv: DataFrame, days: int = 10) -> DataFrame:
    """Returns over the last ``days`` calendar days before the table-wide
    newest bar.  Each ticker's first bar in the slice gets no row, so its
    stored return is left alone when the result is upserted.

    The bound is a one-row aggregate joined back (broadcast by size), so no
    value travels through the driver.
    """
    bound = ohlcv.agg(F.date_sub(F.max("trade_date"), days).alias("_from"))
    sliced = _valid_closes(ohlcv).join(F.broadcast(bound), how="inner").filter(
        F.col("trade_date") >= F.col("_from")
    )
    return log_returns(sliced.drop("_from"))


def trailing_return(returns: DataFrame, lookback_days: int = 252) -> DataFrame:
    """Sum and count of each ticker's latest ``lookback_days`` returns, kept
    when the count is at least 80% of the lookback."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    latest = returns.withColumn("_rn", F.row_number().over(w)).filter(
        F.col("_rn") <= lookback_days
    )
    agg = latest.groupBy("ticker").agg(
        F.sum("log_return").alias("cumulative_return"),
        F.count("log_return").alias("data_points"),
    )
    return agg.filter(F.lit(5) * F.col("data_points") >= F.lit(4 * lookback_days))


def rs_percentile(trailing: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``100 (rank - 1) / (n - 1)`` over all tickers, ties sharing the lowest
    rank; sums equal to 10 decimals count as tied.

    This is the one global ordering in the screener.  Its input holds one row
    per ticker (bounded by the listed universe, tens of thousands of rows),
    which is why a single ordered partition is acceptable here.  With
    ``within`` each group of those columns is ranked on its own.
    """
    w = Window.partitionBy(*within).orderBy(F.round("cumulative_return", 10).asc_nulls_last())
    return trailing.withColumn("rs_percentile", F.lit(100.0) * F.percent_rank().over(w))


def relative_strength_percentile(ohlcv: DataFrame, lookback_days: int = 252) -> DataFrame:
    return rs_percentile(trailing_return(log_returns(ohlcv), lookback_days)).select(
        "ticker", "cumulative_return", "data_points", "rs_percentile"
    )


def latest_price(ohlcv: DataFrame) -> DataFrame:
    """Close on each ticker's newest bar, even when that close is NULL."""
    return ohlcv.groupBy("ticker").agg(
        F.max_by(F.struct(nan_to_null("price_close").alias("c")), "trade_date")
        .getField("c")
        .alias("current_price")
    )
