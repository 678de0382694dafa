"""Realised gains, first in first out, without walking through an account's trades one by one.

Bought shares are laid out on a line in the order of their purchase. Sales use
them up from its beginning, so all shares that were ever covered form one
stretch, whose end after each trade is a running minimum. The cost of a sale is
the cost of the line between two such ends. Shares are counted in millionths,
as whole numbers, so no share is lost or sold twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import computed_once, nan_to_null

HOLDING = ["account", "symbol"]
MILLION = 1_000_000


def trade_day(trades: DataFrame) -> Column:
    """The day of each trade: its ``trade_date``, or where ``trades`` has none, that of its ``date`` text."""
    return F.col("trade_date") if "trade_date" in trades.columns else F.try_to_date(F.substring("date", 1, 10))


def later_splits(ohlcv: DataFrame) -> DataFrame:
    """``symbol`` and its ``splits``: few dates and factors, as splits are rare."""
    split = nan_to_null("split")
    return ohlcv.filter((split > 0) & (split != 1)).groupBy(F.col("ticker").alias("symbol")).agg(
        F.collect_list(F.struct("trade_date", "split")).alias("splits"))


def split_factor(day: str) -> Column:
    """What one share of ``day`` has become since, by the column ``splits``."""
    after = F.filter("splits", lambda s: s["trade_date"] > F.col(day))
    return F.coalesce(F.aggregate(after, F.lit(1.0), lambda factor, s: factor * s["split"]), F.lit(1.0))


def _counted(trades: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """Trades with a valid date, their shares in today's millionths, and the money they move."""
    dated = trades.withColumn("trade_date", trade_day(trades)).filter("trade_date IS NOT NULL")
    amount = F.abs("quantity") * F.col("price")
    costs = F.col("commission") + F.col("fees")
    counted = dated.join(later_splits(ohlcv), "symbol", "left").select(
        "file_name", "line_no", *HOLDING, "trade_date", (F.col("side") == "sell").alias("sale"),
        F.round(F.round(F.abs("quantity") * split_factor("trade_date"), 6) * MILLION).cast("long").alias("units"),
        F.when(F.col("side") == "buy", amount + costs).otherwise(amount - costs).alias("money"))
    return computed_once(counted, "units").filter("units > 0")


def match_lots(trades: DataFrame, ohlcv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(sales, held)`` for ``trades`` with their ``account``.

    sales: file_name, line_no, account, symbol, trade_date, shares, covered,
    proceeds, cost and gain of each sale. Shares are counted after all splits
    since. Within a day buys come before sales. A sale takes the oldest shares
    that are left; what it lacks stays uncovered, whatever is bought later, and
    has no proceeds. held: account, symbol, shares and cost of what is left.
    """
    order = ["trade_date", "sale", "file_name", "line_no"]
    line = Window.partitionBy(*HOLDING).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    bought, sold = (F.sum(F.when(F.col("sale") == s, F.col("units")).otherwise(0)).over(line) for s in (False, True))
    spent = F.sum(F.when(~F.col("sale"), F.col("money")).otherwise(0.0)).over(line)
    walked = (_counted(trades, ohlcv).withColumns({"bought": bought, "sold": sold, "spent": spent})
              .withColumn("used", F.col("sold") + F.least(F.lit(0), F.min(F.col("bought") - F.col("sold")).over(line))))
    # The purchase that a place on the line belongs to is the first one that ends there or later.
    at = F.when(F.col("sale"), F.col("used")).otherwise(F.col("bought"))
    back = Window.partitionBy(*HOLDING).orderBy(F.col("at").desc(), "sale").rowsBetween(Window.unboundedPreceding, 0)
    lot = F.last(F.when(~F.col("sale"), F.struct("bought", "spent", "units", "money")), ignorenulls=True).over(back)
    rest = (F.col("lot.bought") - F.col("at")) / F.col("lot.units")
    priced = walked.withColumn("at", at).withColumn("lot", lot).withColumn(
        "value", F.when(F.col("at") == 0, 0.0).otherwise(F.col("lot.spent") - rest * F.col("lot.money")))
    sales = Window.partitionBy(*HOLDING).orderBy(*order)
    covered = F.col("used") - F.coalesce(F.lag("used").over(sales), F.lit(0))
    cost = F.col("value") - F.coalesce(F.lag("value").over(sales), F.lit(0.0))
    matched = priced.filter("sale").withColumns({"units_covered": covered, "cost": F.when(covered > 0, cost).otherwise(0.0)}
                                                ).withColumn("proceeds", F.col("money") * F.col("units_covered") / F.col("units"))
    gain = F.col("proceeds") - F.col("cost")
    realised = matched.select(
        "file_name", "line_no", *HOLDING, "trade_date", (F.col("units") / MILLION).alias("shares"),
        (F.col("units_covered") / MILLION).alias("covered"), "proceeds", "cost",
        F.when(F.abs(gain) > 1e-6, gain).otherwise(0.0).alias("gain"))
    left = priced.groupBy(*HOLDING).agg(
        F.max("bought").alias("bought"), F.max("used").alias("used"), F.max("spent").alias("spent"),
        F.coalesce(F.max(F.when(F.col("sale"), F.col("value"))), F.lit(0.0)).alias("gone"))
    return realised, left.filter("bought > used").select(
        *HOLDING, ((F.col("bought") - F.col("used")) / MILLION).alias("shares"), (F.col("spent") - F.col("gone")).alias("cost"))
