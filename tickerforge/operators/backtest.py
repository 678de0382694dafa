"""The screener's picks at every month end, from what was known then.

One plan covers all days.  Prices are reduced to one row per ticker and month
before anything is repeated for later days, and landed statements to one row
per fiscal period and month that brought news of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null, parse_iso_date, safe_div
from tickerforge.operators import fundamentals as fund
from tickerforge.operators.returns import rs_percentile
from tickerforge.operators.screener import Thresholds, figures, passes

DAY_KEY = ("as_of", "ticker")
MONTH_DAYS = 21  # trading days of a month of lookback


def month_ends(ohlcv: DataFrame) -> DataFrame:
    """The last traded day of every calendar month: ``as_of`` and its ``month``."""
    return ohlcv.groupBy(F.trunc("trade_date", "month").alias("month")).agg(F.max("trade_date").alias("as_of"))


def until_next(rows: DataFrame, all_days: DataFrame) -> DataFrame:
    """``rows`` repeated for every month end from their ``as_of`` on and before their ``until``, if that is set.

    ``all_days`` is one row with the array ``days`` of all month ends.
    """
    stands = F.filter("days", lambda d: (d >= F.col("as_of")) & (F.col("until").isNull() | (d < F.col("until"))))
    return rows.crossJoin(F.broadcast(all_days)).select(
        *[c for c in rows.columns if c not in ("as_of", "until")], F.explode(stands).alias("as_of"))


def prices_known_at(ohlcv: DataFrame, days: DataFrame, lookbacks: Sequence[int] = (252,)) -> DataFrame:
    """Per month end and ticker traded by then: newest close, newest close
    above 0, trailing return with its number of returns, and the return until
    the next month end. Each of ``lookbacks`` gives a row, with its ``lookback_days``.

    The sum of consecutive log returns is the log return over the whole span,
    so one lookup replaces a sliding sum.  A ticker that stops trading keeps
    its last values.
    """
    # Dealt out by ticker once, the bars stay where they are in every later step.
    bars = ohlcv.select("ticker", "trade_date", nan_to_null("price_close").alias("close")).repartition("ticker")
    # Bars without a ticker have no returns.
    usable = F.coalesce((F.col("close") > 0) & F.col("ticker").isNotNull(), F.lit(False))
    bars = bars.withColumns({"month": F.trunc("trade_date", "month"), "usable": usable})
    line = Window.partitionBy("ticker", "usable").orderBy("trade_date")
    nth = F.row_number().over(line) - 1
    oldest = F.first("close").over(line)
    trailing = F.array(*[F.struct(
        F.lit(n).alias("lookback_days"),
        F.ln(F.col("close") / F.coalesce(F.lag("close", n).over(line), oldest)).alias("cumulative_return"),
        F.least(nth, F.lit(n)).alias("data_points")) for n in lookbacks])
    span = F.when(F.col("usable"), F.struct(F.col("close").alias("usable_close"), trailing.alias("trailing")))
    last_of_month = ~F.col("month").eqNullSafe(F.col("next_month"))
    newest = bars.withColumns({"span": span, "next_month": F.lead("month").over(line)}).filter(last_of_month).groupBy(
        "ticker", "month").agg(
        F.max_by("span", F.when(F.col("usable"), F.col("trade_date"))).alias("span"),
        F.max_by(F.struct(F.col("close").alias("current_price")), "trade_date").alias("bar"))
    # The days number one per calendar month, whatever the size of the tables.
    monthly = newest.join(F.broadcast(days), "month")
    by_day = Window.partitionBy("ticker").orderBy("as_of")
    all_days = days.agg(F.sort_array(F.collect_list("as_of")).alias("days"))
    until = F.lead("as_of").over(by_day)
    held = monthly.select("ticker", "as_of", "bar", F.last("span", ignorenulls=True).over(by_day).alias("span"),
                          until.alias("until"))
    filled = until_next(held, all_days)
    following = F.lead("span.usable_close").over(by_day)
    forward = (following / F.col("span.usable_close") - 1).alias("forward_return")
    return filled.select("as_of", "ticker", "bar.current_price", forward, F.col("span.trailing").alias("trailing")).select(
        "as_of", "ticker", "current_price", "forward_return", F.inline_outer("trailing"))


def periods_known_at(statements: DataFrame, ohlcv: DataFrame, days: DataFrame) -> DataFrame:
    """Fiscal periods whose three statement kinds were filed by each month end,
    with the figures of the newest income statement then known and the market
    value on the period's last day, if that was traded by then.

    Filings are merged and priced with one row per period and month end that
    brought news of it. Only then are they repeated for the later month ends.
    """
    all_days = days.agg(F.collect_list("as_of").alias("days"))
    rows = statements.select(
        "seq", "statement", F.col("symbol").alias("ticker"), "date", "period",
        parse_iso_date("date").alias("period_end_date"), parse_iso_date("fillingDate").alias("filed"),
        F.struct(nan_to_null("operatingIncome").alias("ebit"), nan_to_null("revenue").alias("revenue"),
                 nan_to_null("netIncome").alias("net_income"),
                 nan_to_null("weightedAverageShsOutDil").alias("shares")).alias("income"))
    income_seq = F.when(F.col("statement") == "income", F.col("seq"))
    filed = [kind + "_filed" for kind in fund.KINDS]
    key = ["ticker", "period_end_date", "date", "period"]
    news = rows.crossJoin(F.broadcast(all_days)).withColumn(
        "as_of", F.array_min(F.filter("days", lambda d: d >= F.col("filed")))).filter("as_of IS NOT NULL").groupBy(
        *key, "as_of").agg(
        F.max_by("income", income_seq).alias("income"), F.max(income_seq).alias("income_seq"),
        *[F.bool_or(F.col("statement") == kind).alias(name) for kind, name in zip(fund.KINDS, filed)])
    line = Window.partitionBy(*key).orderBy("as_of")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = news.repartition("ticker", "period_end_date").select(
        *key, "as_of", F.lead("as_of").over(line).alias("until"),
        F.max_by("income", "income_seq").over(so_far).alias("income"),
        *[F.bool_or(name).over(so_far).alias(name) for name in filed]).filter(" AND ".join(filed))
    # Only days on which some period ends are looked up. Their number is bounded by the calendar.
    ends = rows.select("period_end_date").distinct()
    closes = ohlcv.select("ticker", F.col("trade_date").alias("period_end_date"),
                          nan_to_null("price_close").alias("close")).join(F.broadcast(ends), "period_end_date", "left_semi")
    priced = known.join(closes, ["ticker", "period_end_date"], "left")
    # The rows are few until they are repeated: merged by size, their partitions would be few and grow large.
    partitions = int(ohlcv.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cap = F.when(F.col("period_end_date") <= F.col("as_of"), F.col("close") * F.col("income.shares"))
    return until_next(priced.repartition(partitions, "ticker"), all_days).select(
        *DAY_KEY, "period_end_date", F.col("period").alias("report_type"), "income.ebit", "income.revenue",
        cap.alias("market_cap"), safe_div(cap, "income.net_income").alias("pe_ratio"))


def _candidates(ohlcv: DataFrame, statements: DataFrame, stocks: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Every stock with all five factors, per month end and lookback."""
    days = month_ends(ohlcv)
    prices = prices_known_at(ohlcv, days, lookbacks)
    enough = F.lit(5) * F.col("data_points") >= F.lit(4) * F.col("lookback_days")
    ranked = rs_percentile(prices.filter(enough), ["as_of", "lookback_days"])
    periods = periods_known_at(statements, ohlcv, days)
    return (
        ranked.join(stocks.select("ticker"), "ticker")
        .join(fund.latest_ebit(periods, DAY_KEY), [*DAY_KEY])
        .join(fund.revenue_cagr(periods, DAY_KEY), [*DAY_KEY])
        .join(fund.latest_market_cap(periods, DAY_KEY), [*DAY_KEY])
    )


def screener_history(ohlcv: DataFrame, statements: DataFrame, stocks: DataFrame,
                     t: Thresholds = Thresholds()) -> DataFrame:
    """The screener's winners at every month end and their return until the next."""
    found = _candidates(ohlcv, statements, stocks, [t.lookback_days])
    return found.filter(passes(t)).select(*DAY_KEY, *figures(), "forward_return")


def parameter_surface(ohlcv: DataFrame, statements: DataFrame, stocks: DataFrame, t: Thresholds = Thresholds(),
                      lookback_months: Sequence[int] = tuple(range(6, 37, 3)),
                      percentiles: Sequence[int] = tuple(range(50, 100, 5))) -> DataFrame:
    """How the screener's past picks did for every pair of lookback and minimum percentile.

    One row per pair, with or without picks: ``picks``, the ``months`` that had
    any, the ``mean_return`` of a pick until the next month end, the mean of the
    ``worst_month``, and the ``total_return`` of money spread evenly over each
    month's picks, at rest in months without. A month counts ``MONTH_DAYS``
    returns; the other thresholds are those of ``t``. The last month end is left
    out, as nothing follows it. All pairs share one pass over prices and filings.
    """
    found = _candidates(ohlcv, statements, stocks, [MONTH_DAYS * m for m in lookback_months])
    # Only the last month end has no return until the next.
    picked = found.filter(passes(replace(t, min_rs_percentile=min(percentiles)))).filter("forward_return IS NOT NULL")
    limits = F.array(*[F.lit(p) for p in percentiles])
    pair = ["lookback_months", "min_percentile"]
    monthly = picked.select(
        "as_of", "forward_return", (F.col("lookback_days") / MONTH_DAYS).cast("int").alias("lookback_months"),
        F.explode(F.filter(limits, lambda p: p <= F.col("rs_percentile"))).alias("min_percentile"),
    ).groupBy(*pair, "as_of").agg(F.count(F.lit(1)).alias("n"), F.sum("forward_return").alias("total"))
    mean = F.col("total") / F.col("n")
    surface = monthly.groupBy(*pair).agg(
        F.sum("n").alias("picks"), F.count(F.lit(1)).alias("months"), (F.sum("total") / F.sum("n")).alias("mean_return"),
        F.min(mean).alias("worst_month"), (F.product(1 + mean) - 1).alias("total_return"))
    pairs = ohlcv.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in lookback_months])).alias("lookback_months")).withColumn(
        "min_percentile", F.explode(limits))
    return pairs.join(surface, pair, "left").fillna(0, ["picks", "months", "total_return"])
