"""Month-end value and gain of brokerage accounts, rebuilt from their trades and dividends.

Shares are counted in today's units, that is after all splits since, so what an
account holds at a month end is a plain running sum. A symbol's price at a month
end is brought to the same units. Entries are summed per account, symbol and
month before anything is repeated for later months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null
from tickerforge.operators.backtest import month_ends
from tickerforge.operators.lots import split_factor, trade_day

FLOWS = ["bought", "sold", "dividends"]
NOTHING = 0.001  # smaller amounts are left-overs of rounding


def _entries(trades: DataFrame, cashflows: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """Trades and dividends with a valid date, the symbol's splits and its first day with a price.

    Sold shares are negative, those of a dividend NULL.
    """
    buy, shares = F.col("side") == "buy", F.abs("quantity")
    costs = F.col("commission") + F.col("fees")
    none = F.lit(0.0)
    traded = trades.select(
        "account", "symbol", trade_day(trades).alias("day"), F.when(buy, shares).otherwise(-shares).alias("shares"),
        F.when(buy, shares * F.col("price") + costs).otherwise(none).alias("bought"),
        F.when(buy, none).otherwise(shares * F.col("price") - costs).alias("sold"), none.alias("dividends"))
    paid = cashflows.select("account", "symbol", trade_day(cashflows).alias("day"), F.lit(None).cast("double").alias("shares"),
                            none.alias("bought"), none.alias("sold"), F.col("amount").alias("dividends"))
    split = nan_to_null("split")
    symbols = ohlcv.groupBy(F.col("ticker").alias("symbol")).agg(
        F.min(F.when(nan_to_null("close_unadj") > 0, F.col("trade_date"))).alias("priced_from"),
        F.collect_list(F.when((split > 0) & (split != 1), F.struct("trade_date", "split"))).alias("splits"))
    return traded.unionByName(paid).filter("day IS NOT NULL").join(symbols, "symbol", "left")


def _until_next(rows: DataFrame, keys: list[str], days: DataFrame) -> DataFrame:
    """Each row once for its own ``month_end`` and for every later one before the next row of its ``keys``.

    ``own`` tells the first from the others.
    """
    until = F.lead("month_end").over(Window.partitionBy(*keys).orderBy("month_end"))
    lasting = F.filter("days", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return (rows.withColumn("until", until).withColumnRenamed("month_end", "since").crossJoin(F.broadcast(days))
            .withColumn("month_end", F.explode(lasting)).withColumn("own", F.col("month_end") == F.col("since"))
            .drop("since", "until", "days"))


def _unit_prices(ohlcv: DataFrame, days: DataFrame) -> DataFrame:
    """What one of today's shares was worth at each month end, by the newest unadjusted close above 0."""
    raw, split = nan_to_null("close_unadj"), nan_to_null("split")
    monthly = ohlcv.groupBy(F.col("ticker").alias("symbol"), F.trunc("trade_date", "month").alias("month")).agg(
        F.max_by(raw, F.when(raw > 0, F.col("trade_date"))).alias("price"),
        F.product(F.when(split > 0, split)).alias("split"))
    later = Window.partitionBy("symbol").orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # No bar of a month is later than its month end, so whole months of splits lie before or after it.
    lasting = _until_next(
        monthly.join(F.broadcast(month_ends(ohlcv)), "month").withColumnRenamed("as_of", "month_end").withColumns({
            "after": F.coalesce(F.product("split").over(later), F.lit(1.0)),
            "price": F.last("price", ignorenulls=True).over(
                Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))}),
        ["symbol"], days)
    return lasting.select("symbol", "month_end", (F.col("price") / F.col("after")).alias("unit_price"))


def account_performance(trades: DataFrame, cashflows: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """One row per account and month end, from the account's first trade on.

    ``value`` is that of all holdings, ``bought``, ``sold`` and ``dividends`` the
    money moved since the month end before, and ``gain`` what the value changed
    by beyond that. A month ends with the last day that has bars. More shares
    sold than bought are a negative holding. Entries before their symbol's first
    price count nowhere; ``unpriced_entries`` lists them. Both ``trades`` and
    ``cashflows`` carry their ``account``, which may be NULL.
    """
    # One day per calendar month, whatever the size of the tables.
    days = month_ends(ohlcv).agg(F.sort_array(F.collect_list("as_of")).alias("days"))
    counted = _entries(trades, cashflows, ohlcv).filter("day >= priced_from").crossJoin(F.broadcast(days))
    monthly = counted.withColumn("month_end", F.array_min(F.filter("days", lambda d: d >= F.col("day")))).filter(
        "month_end IS NOT NULL").groupBy("account", "symbol", "month_end").agg(
        F.coalesce(F.sum(F.col("shares") * split_factor("day")), F.lit(0.0)).alias("units"),
        F.bool_or(F.col("shares").isNotNull()).alias("traded"), *[F.sum(c).alias(c) for c in FLOWS])
    so_far = Window.partitionBy("account", "symbol").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    until = F.lead("month_end").over(Window.partitionBy("account", "symbol").orderBy("month_end"))
    held = monthly.withColumns({"units": F.sum("units").over(so_far), "until": until}).withColumnRenamed("month_end", "since")
    # A symbol has a price at every month end since its first. The prices come to a
    # holding as one row, so its months are summed up where they arise.
    prices = _unit_prices(ohlcv, days).groupBy("symbol").agg(
        F.collect_list(F.struct("month_end", "unit_price")).alias("prices"))
    lasting = F.filter("prices", lambda p: (p["month_end"] == F.col("since")) | (F.col("units") != 0) & (
        p["month_end"] > F.col("since")) & (F.col("until").isNull() | (p["month_end"] < F.col("until"))))
    valued = held.join(prices, "symbol").select("account", "since", "units", "traded", *FLOWS, F.inline(lasting)).withColumn(
        "own", F.col("month_end") == F.col("since"))
    totals = valued.groupBy("account", "month_end").agg(
        F.sum(F.col("units") * F.col("unit_price")).alias("value"), F.bool_or(F.col("own") & F.col("traded")).alias("traded"),
        *[F.sum(F.when(F.col("own"), F.col(c)).otherwise(0.0)).alias(c) for c in FLOWS])
    first = F.min(F.when(F.col("traded"), F.col("month_end"))).over(Window.partitionBy("account"))
    # Months without a row are those without holdings.
    whole = _until_next(totals.withColumn("first", first).filter("month_end >= first"), ["account"], days).select(
        "account", "month_end", *[F.when(F.col("own"), F.col(c)).otherwise(0.0).alias(c) for c in ["value", *FLOWS]])
    before = F.lag("value", 1, 0.0).over(Window.partitionBy("account").orderBy("month_end"))
    gain = F.col("value") - before - F.col("bought") + F.col("sold") + F.col("dividends")
    return whole.withColumn("gain", gain).select("account", "month_end", *[
        F.when(F.abs(c) > NOTHING, F.col(c)).otherwise(0.0).alias(c) for c in ["value", *FLOWS, "gain"]])


def unpriced_entries(trades: DataFrame, cashflows: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """Symbols whose entries no account value counts, as the symbol had no price by their day.

    Per account and symbol: the numbers of such trades and dividends, their
    first and last day, and the day of the symbol's first price, if it has any.
    """
    left_out = _entries(trades, cashflows, ohlcv).filter("priced_from IS NULL OR day < priced_from")
    return left_out.groupBy("account", "symbol").agg(
        F.count("shares").alias("trades"), F.count_if(F.col("shares").isNull()).alias("dividends"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.first("priced_from").alias("priced_from"))
