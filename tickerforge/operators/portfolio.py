"""Holdings valued at stored closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null


def value_holdings(positions: DataFrame, ohlcv: DataFrame, stocks: DataFrame) -> DataFrame:
    """One row per account and symbol: cost, market value, gain and weight.

    Exact repeats of a position count once; short positions are negative.
    The price is the newest close above 0, NULL where a symbol has none; such
    a holding has no value and counts in no weight.  Weights share an
    account's absolute value.
    """
    held = (
        positions.distinct()
        .select("account", F.col("contract.symbol").alias("symbol"), "position", "avgCost")
        .filter(F.col("symbol").isNotNull() & (F.col("position") != 0))
        .groupBy("account", "symbol")
        .agg(F.sum("position").alias("position"), F.sum(F.col("position") * F.col("avgCost")).alias("cost"))
    )
    close = nan_to_null("price_close")
    prices = ohlcv.filter(close > 0).groupBy(F.col("ticker").alias("symbol")).agg(
        F.max_by("price_close", "trade_date").alias("price"), F.max("trade_date").alias("price_date"))
    sectors = stocks.select(F.col("ticker").alias("symbol"), "sector")
    # An account's window holds one row per symbol, so the listed universe bounds it.
    account = Window.partitionBy("account")
    value = F.col("position") * F.col("price")
    valued = held.join(prices, "symbol", "left").join(sectors, "symbol", "left").withColumn("market_value", value)
    return valued.select(
        "account", "symbol", "sector", "position", "cost", "price", "price_date", "market_value",
        (F.col("market_value") - F.col("cost")).alias("gain"),
        F.try_divide(F.col("market_value"), F.sum(F.abs("market_value")).over(account)).alias("weight"))
