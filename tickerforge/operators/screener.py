"""Momentum-and-growth screener.

Five per-ticker factors are each reduced to one row per ticker and joined to
``stocks``; the joins are all on ``ticker``, so once the factor tables are
hash-partitioned on it the join chain needs no further exchange.  The
relative-strength percentile is ranked over every ticker that passes the
coverage test *before* the join to ``stocks`` and before any threshold, so
ETFs and delisted tickers are part of the ranked population.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.functions.core import round_half_away
from tickerforge.operators import fundamentals as fund
from tickerforge.operators import returns as ret

OUTPUT_COLUMNS = [
    "ticker", "company_name", "sector", "industry", "exchange", "current_price",
    "market_cap", "rs_percentile", "ebit", "revenue_cagr_3y", "pe_ratio",
]


@dataclass(frozen=True)
class Thresholds:
    min_price: float = 35.0
    min_market_cap: float = 5e7
    lookback_days: int = 252
    min_ebit: float = 1e7
    min_revenue_cagr: float = 0.10
    min_rs_percentile: float = 80.0


@dataclass
class Factors:
    """The per-ticker factor tables the screener joins."""

    price: DataFrame       # ticker, current_price
    rs: DataFrame          # ticker, cumulative_return, data_points, rs_percentile
    ebit: DataFrame        # ticker, ebit
    cagr: DataFrame        # ticker, cagr_3y
    market_cap: DataFrame  # ticker, period_end_date, report_type, market_cap, pe_ratio


def build_factors(ohlcv: DataFrame, fundamentals: DataFrame, lookback_days: int = 252) -> Factors:
    ratios = fund.fundamental_ratios(fundamentals, ohlcv, "exact")
    return Factors(
        price=ret.latest_price(ohlcv),
        rs=ret.relative_strength_percentile(ohlcv, lookback_days),
        ebit=fund.latest_ebit(fundamentals),
        cagr=fund.revenue_cagr(fundamentals),
        market_cap=fund.latest_market_cap(ratios),
    )


def passes(t: Thresholds) -> Column:
    """Every factor at or above its threshold, unrounded."""
    return (
        (F.col("current_price") >= t.min_price)
        & (F.col("market_cap") >= t.min_market_cap)
        & (F.col("ebit") >= t.min_ebit)
        & (F.col("cagr_3y") >= t.min_revenue_cagr)
        & (F.col("rs_percentile") >= t.min_rs_percentile)
    )


def figures() -> list[Column]:
    """The six figures of a winner, rounded for output."""
    return [
        round_half_away("current_price", 2).alias("current_price"),
        round_half_away("market_cap", 0).alias("market_cap"),
        round_half_away("rs_percentile", 2).alias("rs_percentile"),
        round_half_away("ebit", 0).alias("ebit"),
        round_half_away("cagr_3y", 4).alias("revenue_cagr_3y"),
        round_half_away("pe_ratio", 2).alias("pe_ratio"),
    ]


def screen(stocks: DataFrame, factors: Factors, t: Thresholds = Thresholds()) -> DataFrame:
    """Winners: every factor present and at or above its threshold, rounded for
    output and ordered by percentile then market cap, descending."""
    joined = (
        stocks.select("ticker", "company_name", "sector", "industry", "exchange")
        .join(factors.price, "ticker")
        .join(factors.rs.select("ticker", "rs_percentile"), "ticker")
        .join(factors.ebit, "ticker")
        .join(factors.cagr, "ticker")
        .join(factors.market_cap.select("ticker", "market_cap", "pe_ratio"), "ticker")
    )
    return joined.filter(passes(t)).orderBy(F.col("rs_percentile").desc(), F.col("market_cap").desc()).select(
        "ticker", "company_name", "sector", "industry", "exchange", *figures())


def screener_summary(winners: DataFrame) -> DataFrame:
    """One row: count, mean percentile, exact median price, mean CAGR in
    percent and total market cap in billions, from the rounded winners."""
    return winners.agg(
        F.count(F.lit(1)).alias("winners"),
        F.avg("rs_percentile").alias("avg_rs_percentile"),
        F.median("current_price").alias("median_price"),
        F.avg(F.col("revenue_cagr_3y") * 100).alias("avg_cagr_pct"),
        (F.sum("market_cap") / F.lit(1e9)).alias("total_cap_billions"),
    )


def sector_distribution(winners: DataFrame) -> DataFrame:
    """Winners per non-NULL sector, largest first."""
    return (
        winners.filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("sector"))
    )


def format_screener(winners: DataFrame) -> DataFrame:
    """Report strings under display names: ``$1.2M`` caps, ``$1.23`` prices,
    ``1.2`` percentiles, ``1.2%`` growth and ``1.2x`` P/E, ``N/A`` for NULL."""

    def fmt(c, pattern, scale=1.0):
        return F.when(F.col(c).isNull(), F.lit("N/A")).otherwise(
            F.format_string(pattern, F.col(c) * F.lit(scale))
        )

    return winners.select(
        F.col("ticker").alias("Ticker"),
        F.col("company_name").alias("Company"),
        F.col("sector").alias("Sector"),
        F.col("industry").alias("Industry"),
        F.col("exchange").alias("Exchange"),
        fmt("current_price", "$%.2f").alias("Price"),
        fmt("market_cap", "$%.1fM", 1e-6).alias("Market Cap"),
        fmt("rs_percentile", "%.1f").alias("RS Percentile"),
        fmt("ebit", "$%.1fM", 1e-6).alias("EBIT"),
        fmt("revenue_cagr_3y", "%.1f%%", 100.0).alias("Revenue CAGR 3Y"),
        fmt("pe_ratio", "%.1fx").alias("P/E"),
    )
