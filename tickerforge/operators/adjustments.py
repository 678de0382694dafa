"""Price history restated for splits and dividends.

A vendor adjusts past closes when a split happens, but bars stored before it
keep their old values, so the next return shows a jump that never was. Every
bar keeps its unadjusted close, and the bars since then tell all splits and
dividends; running products of these, from the newest bar back, restate the
whole history of a ticker in one sorted pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null

RESTATED = ["price_open", "price_high", "price_low", "price_close"]


def restate_prices(ohlcv: DataFrame) -> DataFrame:
    """The bars of every ticker with a split or dividend, with prices on the newest bar's footing.

    ``price_close`` is ``close_unadj`` over the product of all later splits,
    and the other prices of a bar move along with it. ``close_total`` counts
    dividends in too: each later one lowers it by the dividend's share of the
    last close before it. Splits and dividends that are missing or not above 0
    change nothing. Restating again gives the same bars. All columns of
    ``ohlcv`` stay.
    """
    ticker = Window.partitionBy("ticker")
    newer = ticker.orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    older = ticker.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    raw = nan_to_null("close_unadj")
    split = F.when(nan_to_null("split") > 0, F.col("split")).otherwise(1.0)
    dividend = F.when(nan_to_null("dividend") > 0, F.col("dividend")).otherwise(0.0)
    before = F.last(F.when(raw > 0, raw), ignorenulls=True).over(older)
    kept = 1 - F.col("_dividend") * F.col("_split") / before
    factors = (ohlcv.withColumns({"_split": split, "_dividend": dividend})
               .withColumn("_any", F.max((F.col("_split") != 1) | (F.col("_dividend") > 0)).over(ticker)).filter("_any")
               .withColumn("_kept", F.when((F.col("_dividend") > 0) & (kept > 0), kept).otherwise(1.0))
               .withColumn("_close", raw / F.coalesce(F.product("_split").over(newer), F.lit(1.0)))
               .withColumn("close_total", F.col("_close") * F.coalesce(F.product("_kept").over(newer), F.lit(1.0))))
    old = nan_to_null("price_close")
    moved = {c: F.when((old > 0) & (F.col("_close") > 0), nan_to_null(c) * F.col("_close") / old)
             for c in RESTATED[:-1]}
    # One step for all, as the other prices are measured by the old close.
    return factors.withColumns({**moved, "price_close": F.col("_close")}).select(*ohlcv.columns, "close_total")
