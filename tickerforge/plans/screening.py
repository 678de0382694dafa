"""Screener jobs over a folder of stored tables and landed statements.

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.operators import backtest
from tickerforge.operators import fundamentals as fund
from tickerforge.operators import returns as ret
from tickerforge.operators import screener as scr
from tickerforge.sources.tables import TableSet

RELAXED = scr.Thresholds(
    min_price=10, min_market_cap=1e6, lookback_days=252, min_ebit=1e6,
    min_revenue_cagr=0.0, min_rs_percentile=50,
)


def fundamentals_of(t: TableSet) -> DataFrame:
    return fund.merge_statements(t.statements)


def screener_winners(
    spark: SparkSession, data_dir: str, thresholds: scr.Thresholds = scr.Thresholds()
) -> DataFrame:
    """Stocks meeting every screener threshold (defaults: price 35, cap 5e7,
    lookback 252, EBIT 1e7, CAGR 10%, percentile 80)."""
    t = TableSet(spark, data_dir)
    factors = scr.build_factors(t.ohlcv, fundamentals_of(t), thresholds.lookback_days)
    return scr.screen(t.stocks, factors, thresholds)


def screener_winners_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screener with loose thresholds, for small samples of the market."""
    return screener_winners(spark, data_dir, RELAXED)


def screener_history(
    spark: SparkSession, data_dir: str, thresholds: scr.Thresholds = scr.Thresholds()
) -> DataFrame:
    """The screener's picks at every month end, as known then, and their return until the next."""
    t = TableSet(spark, data_dir)
    return backtest.screener_history(t.ohlcv, t.statements, t.stocks, thresholds)


def screener_parameter_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the screener's past picks did for each lookback and minimum percentile that can be set."""
    t = TableSet(spark, data_dir)
    return backtest.parameter_surface(t.ohlcv, t.statements, t.stocks)


def screener_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.screener_summary(screener_winners(spark, data_dir))


def sector_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.sector_distribution(screener_winners(spark, data_dir))


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.log_returns(TableSet(spark, data_dir).ohlcv)


def log_returns_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.log_returns_incremental(TableSet(spark, data_dir).ohlcv)


def relative_strength_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.relative_strength_percentile(TableSet(spark, data_dir).ohlcv)


def revenue_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    return fund.revenue_cagr(fundamentals_of(TableSet(spark, data_dir)))


def latest_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return fund.latest_market_cap(fund.fundamental_ratios(fundamentals_of(t), t.ohlcv))


def fundamental_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return fund.fundamental_ratios(fundamentals_of(t), t.ohlcv, "exact")


def fundamental_ratios_next(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return fund.fundamental_ratios(fundamentals_of(t), t.ohlcv, "next")


def fundamental_per_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fund.fundamental_per_share(fundamentals_of(TableSet(spark, data_dir)))


def altman_z(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return fund.altman_z(fundamentals_of(t), t.ohlcv)


def period_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return fund.period_price_asof(fundamentals_of(t), t.ohlcv)


def statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fund.statement_ingest(TableSet(spark, data_dir).statements)


# --------------------------------------------------------------------------
# The screener as a SQL table function
# --------------------------------------------------------------------------

SCREENER_FUNCTION_NAME = "screener_winners"

# The parameter-free per-ticker factors are registered as temporary views;
# the function body does only the lookback-dependent part (trailing sums,
# coverage test, percentile) plus the joins, thresholds and rounding.
SCREENER_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    min_price DOUBLE DEFAULT 35,
    min_market_cap DOUBLE DEFAULT 5e7,
    lookback_days INT DEFAULT 252,
    min_ebit DOUBLE DEFAULT 1e7,
    min_revenue_cagr DOUBLE DEFAULT 0.10,
    min_rs_percentile DOUBLE DEFAULT 80)
RETURNS TABLE (
    ticker STRING, company_name STRING, sector STRING, industry STRING,
    exchange STRING, current_price DOUBLE, market_cap DOUBLE,
    rs_percentile DOUBLE, ebit DOUBLE, revenue_cagr_3y DOUBLE, pe_ratio DOUBLE)
RETURN
WITH trailing AS (
    SELECT ticker, sum(log_return) AS cumulative_return, count(*) AS data_points
    FROM {returns_view}
    WHERE recency <= lookback_days
    GROUP BY ticker
    HAVING 5 * count(*) >= 4 * lookback_days
), ranked AS (
    SELECT ticker,
           100D * percent_rank() OVER (ORDER BY round(cumulative_return, 10)) AS pct
    FROM trailing
)
SELECT f.ticker, f.company_name, f.sector, f.industry, f.exchange,
       round(f.current_price, 2), round(f.market_cap, 0), round(r.pct, 2),
       round(f.ebit, 0), round(f.cagr_3y, 4), round(f.pe_ratio, 2)
FROM {factors_view} f JOIN ranked r ON f.ticker = r.ticker
WHERE f.current_price >= min_price
  AND f.market_cap >= min_market_cap
  AND f.ebit >= min_ebit
  AND f.cagr_3y >= min_revenue_cagr
  AND r.pct >= min_rs_percentile
ORDER BY r.pct DESC, f.market_cap DESC
"""


def register_screener_function(
    spark: SparkSession, ohlcv: DataFrame, stocks: DataFrame, fundamentals: DataFrame,
    name: str = SCREENER_FUNCTION_NAME,
) -> str:
    """Register ``name(min_price, min_market_cap, lookback_days, min_ebit,
    min_revenue_cagr, min_rs_percentile)`` as a SQL table function with
    named, defaulted arguments.  Returns the function name."""
    from pyspark.sql import Window

    returns_view = f"{name}__returns"
    factors_view = f"{name}__factors"
    rets = ret.log_returns(ohlcv)
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    rets.withColumn("recency", F.row_number().over(w)).createOrReplaceTempView(returns_view)
    ratios = fund.fundamental_ratios(fundamentals, ohlcv, "exact")
    factors = (
        stocks.select("ticker", "company_name", "sector", "industry", "exchange")
        .join(ret.latest_price(ohlcv), "ticker")
        .join(fund.latest_ebit(fundamentals), "ticker")
        .join(fund.revenue_cagr(fundamentals), "ticker")
        .join(fund.latest_market_cap(ratios).select("ticker", "market_cap", "pe_ratio"), "ticker")
    )
    factors.createOrReplaceTempView(factors_view)
    spark.sql(SCREENER_FUNCTION_SQL.format(
        name=name, returns_view=returns_view, factors_view=factors_view))
    return name


def screener_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the screener table function and call it from SQL with its
    defaults; equals ``screener_winners``."""
    t = TableSet(spark, data_dir)
    name = register_screener_function(spark, t.ohlcv, t.stocks, fundamentals_of(t))
    return spark.sql(f"SELECT * FROM {name}()")


def fundamentals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fundamentals rows merged from the landed statements."""
    return fundamentals_of(TableSet(spark, data_dir))
