"""Buy orders sized by how far a stock moves on an ordinary day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null


def atr_orders(tickers: DataFrame, ohlcv: DataFrame, bars: int = 14, distance: float = 2.0,
               risk: float = 1000.0) -> tuple[DataFrame, DataFrame]:
    """``(orders, left_out)`` for the distinct ``tickers(ticker)``.

    The average true range (``atr``) is the mean over the newest ``bars`` days
    of the range between a day's high, its low and the close before. The stop
    stands ``distance`` ranges below the newest close, and an order takes as
    many whole shares as lose ``risk`` there. Bars without a positive high, low
    and close, or with the high below the low, do not count. left_out gives
    each other ticker the first reason that applies: too_few_bars, no_range,
    no_share or no_stop.
    """
    wanted = tickers.select("ticker").distinct()
    high, low, close = (nan_to_null(f"price_{c}") for c in ("high", "low", "close"))
    usable = ohlcv.join(wanted, "ticker", "left_semi").filter(
        (high > 0) & (low > 0) & (close > 0) & (high >= low)).select(
        "ticker", "trade_date", high.alias("high"), low.alias("low"), close.alias("close"))
    line = Window.partitionBy("ticker").orderBy("trade_date")
    before = F.lag("close").over(line)
    ranges = usable.withColumn("true_range", F.when(
        before.isNotNull(), F.greatest("high", before) - F.least("low", before)))
    newest = ranges.withColumn("back", F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("trade_date").desc()))
                               ).filter(F.col("back") <= bars).groupBy("ticker").agg(
        F.count("true_range").alias("ranges"), F.avg("true_range").alias("atr"),
        F.max("trade_date").alias("price_date"), F.max_by("close", "trade_date").alias("price"))
    stop = F.lit(distance) * F.col("atr")
    sized = wanted.join(newest, "ticker", "left").select(
        "ticker", "price_date", "price", "atr",
        F.floor(F.round(F.try_divide(F.lit(risk), stop), 6)).cast("long").alias("shares"),
        (F.col("price") - stop).alias("stop_price"), (100 * stop / F.col("price")).alias("trail_percent"),
        F.when(F.coalesce("ranges", F.lit(0)) < bars, "too_few_bars").when(F.col("atr") <= 0, "no_range").alias("reason"))
    judged = sized.withColumn("reason", F.coalesce("reason", F.when(F.col("shares") < 1, "no_share").when(
        F.col("stop_price") <= 0, "no_stop")))
    return judged.filter("reason IS NULL").drop("reason"), judged.filter("reason IS NOT NULL").select("ticker", "reason")
