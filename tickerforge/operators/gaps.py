"""Missing trading days of each ticker, as ranges that a backfill can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.sources.bars import normalise_landed_bars


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Each date of ``bars(trade_date)``, whether it is a trading day (Monday to Friday), and ``day_no``,
    the number of trading days up to it.

    Its length is bounded by the calendar, whatever the number of tickers.
    """
    days = bars.select("trade_date").distinct().withColumn("trading", ~F.dayofweek("trade_date").isin(1, 7))
    upto = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("day_no", F.count_if("trading").over(upto))


def backfill_plan(ohlcv: DataFrame, landed: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row for each hole in a ticker's bars: first_day, last_day, days, and how many of them have landed.

    A day counts as traded if any ticker has a stored or landed bar on it. A
    ticker is expected to trade from its first stored bar to its last one, or
    to the newest trading day if it is an active symbol. Bars carry the number
    of their trading day, so a hole is a jump between neighbouring numbers and
    no grid of tickers and days is built.
    """
    newest = ohlcv.agg(F.max("trade_date").alias("newest"))
    stored = ohlcv.select("ticker", "trade_date")
    arrived = normalise_landed_bars(landed).select("ticker", "trade_date").distinct().join(
        F.broadcast(newest), F.col("trade_date") <= F.col("newest")).select("ticker", "trade_date")
    calendar = trading_calendar(stored.select("trade_date").union(arrived.select("trade_date")))
    numbered = stored.join(F.broadcast(calendar), "trade_date")
    active = symbols.filter("is_active = 1").select("ticker", F.lit(True).alias("active"))
    last_no = calendar.agg(F.max("day_no").alias("last_no"))
    # The days just outside a ticker's span close it on both sides, as if they were stored.
    ends = numbered.groupBy("ticker").agg(
        F.min(F.col("day_no") - F.col("trading").cast("int")).alias("before"), F.max("day_no").alias("last")).join(
        active, "ticker", "left").crossJoin(F.broadcast(last_no)).select(
        "ticker", F.explode(F.array("before", F.when(F.col("active"), F.col("last_no")).otherwise(F.col("last")) + 1)))
    points = (numbered.filter("trading").select("ticker", "day_no", F.lit(True).alias("stored"))
              .union(ends.select("ticker", "col", F.lit(True)))
              .union(arrived.join(F.broadcast(calendar.filter("trading")), "trade_date").select(
                  "ticker", "day_no", F.lit(False)))
              .groupBy("ticker", "day_no").agg(F.max("stored").alias("stored")))
    line = Window.partitionBy("ticker").orderBy("day_no")
    holes = (points.withColumn("since", F.last(F.when(F.col("stored"), F.col("day_no")), ignorenulls=True).over(line))
             .groupBy("ticker", "since").agg(F.count_if(~F.col("stored")).alias("landed_days"))
             .withColumn("until", F.lead("since").over(Window.partitionBy("ticker").orderBy("since")))
             .filter("until - since > 1"))
    days = calendar.filter("trading")
    first, last = (F.broadcast(days.select(F.col("day_no").alias(f"{name}_no"), F.col("trade_date").alias(name)))
                   for name in ("first_day", "last_day"))
    return (holes.withColumns({"first_day_no": F.col("since") + 1, "last_day_no": F.col("until") - 1})
            .join(first, "first_day_no").join(last, "last_day_no")
            .select("ticker", "first_day", "last_day", (F.col("until") - F.col("since") - 1).alias("days"), "landed_days"))
