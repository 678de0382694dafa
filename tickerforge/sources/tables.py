"""Explicit schemas and readers for the stored tables and landed files.

Every table lives as ``<root>/<name>.parquet``.  Readers always pass an
explicit schema, so a scan never infers types and Parquet column pruning and
filter pushdown apply to every query built on top.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, DT, L, I, SH, B = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.LongType(),
    T.IntegerType(),
    T.ShortType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SYMBOLS = _schema(
    ("ticker", S), ("company_name", S), ("exchange", S), ("asset_type", S),
    ("is_etf", SH), ("start_date", DT), ("end_date", DT), ("is_active", SH),
    ("date_loaded", DT),
)
STOCKS = _schema(
    ("ticker", S), ("company_name", S), ("industry", S), ("sector", S), ("exchange", S)
)
EXCLUDED_TICKERS = _schema(("ticker", S), ("reason", S), ("date_excluded", DT))
LISTINGS = _schema(
    ("seq", L), ("ticker", S), ("name", S), ("exchange", S), ("assetType", S),
    ("startDate", S), ("endDate", S), ("isActive", B),
)
PROFILE = T.ArrayType(T.StructType([
    T.StructField("industry", S, True), T.StructField("sector", S, True)
]))
COMPANY_META = _schema(
    ("seq", L), ("ticker", S), ("source", S), ("longName", S), ("shortName", S),
    ("quoteType", S), ("industry", S), ("sector", S), ("exchange", S),
    ("profile", PROFILE),
)
OHLCV = _schema(
    ("ticker", S), ("trade_date", DT), ("price_open", D), ("price_high", D),
    ("price_low", D), ("price_close", D), ("close_unadj", D), ("volume", L),
    ("dividend", D), ("split", D),
)
BAR_BATCHES = _schema(
    ("seq", L), ("ticker", S), ("date", S), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", L), ("adjOpen", D), ("adjHigh", D), ("adjLow", D),
    ("adjClose", D), ("adjVolume", L), ("divCash", D), ("splitFactor", D),
)
STATEMENT_MEASURES = (
    "revenue", "operatingIncome", "netIncome", "weightedAverageShsOutDil",
    "totalAssets", "totalLiabilities", "totalEquity", "retainedEarnings",
    "totalCurrentAssets", "totalCurrentLiabilities", "totalDebt",
    "cashAndCashEquivalents", "netCashProvidedByOperatingActivities",
    "netCashUsedForInvestingActivites", "netCashUsedProvidedByFinancingActivities",
    "capitalExpenditure",
)
STATEMENTS = _schema(
    ("seq", L), ("statement", S), ("symbol", S), ("date", S), ("fillingDate", S),
    ("period", S), ("reportedCurrency", S), *[(m, D) for m in STATEMENT_MEASURES],
)
LEDGER_LINES = _schema(
    ("account", S), ("file_name", S), ("line_no", L), ("line", T.BinaryType())
)
SECURITY_MAP = _schema(("line_no", L), ("security", S), ("ticker", S))
SHEET_CELLS = _schema(
    ("workbook", S), ("sheet", S), ("row_no", I), ("col_no", I), ("value", S)
)
POSITIONS = _schema(
    ("account", S),
    ("contract", T.StructType([
        T.StructField("symbol", S, True), T.StructField("exchange", S, True),
        T.StructField("conId", L, True),
    ])),
    ("position", D), ("avgCost", D),
)
FUNDAMENTALS = _schema(
    ("ticker", S), ("period_end_date", DT), ("filing_date", DT), ("report_type", S),
    ("revenue", D), ("ebit", D), ("net_income", D), ("total_assets", D),
    ("total_liabilities", D), ("equity", D), ("retained_earnings", D),
    ("current_assets", D), ("current_liabilities", D), ("total_debt", D),
    ("cash_and_equiv", D), ("cfo", D), ("cfi", D), ("cff", D), ("capex", D),
    ("shares_outstanding", D),
)
DAILY_LOG_RETURNS = _schema(("ticker", S), ("trade_date", DT), ("log_return", D))
ADR_WHITELIST = _schema(
    ("ticker", S), ("company_name", S), ("country", S), ("sector", S), ("notes", S),
    ("date_added", DT),
)
TICKER_REQUESTS = _schema(
    ("ticker", S), ("action", S), ("new_ticker", S), ("reason", S), ("end_date", DT),
    ("company_name", S), ("industry", S), ("sector", S), ("exchange", S), ("country", S),
    ("notes", S),
)
ORDER_REQUESTS = _schema(
    ("seq", L), ("order_id", L), ("action", S), ("ticker", S), ("side", S), ("order_type", S),
    ("quantity", L), ("limit_price", D), ("stop_price", D), ("trail_percent", D),
    ("trail_amount", D), ("time_force", S), ("currency", S),
)
INDEX_MAPPING = _schema(("index_ticker", S), ("etf_ticker", S))

SCHEMAS: dict[str, T.StructType] = {
    "symbols": SYMBOLS,
    "stocks": STOCKS,
    "excluded_tickers": EXCLUDED_TICKERS,
    "listings": LISTINGS,
    "company_meta": COMPANY_META,
    "ohlcv": OHLCV,
    "bar_batches": BAR_BATCHES,
    "statements": STATEMENTS,
    "ledger_lines": LEDGER_LINES,
    "security_map": SECURITY_MAP,
    "sheet_cells": SHEET_CELLS,
    "positions": POSITIONS,
    "fundamentals": FUNDAMENTALS,
    "daily_log_returns": DAILY_LOG_RETURNS,
    "adr_whitelist": ADR_WHITELIST,
    "index_mapping": INDEX_MAPPING,
    "ticker_requests": TICKER_REQUESTS,
    "order_requests": ORDER_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema, or,
    with ``jdbc_url``, the table or ``(query) AS q`` text ``name`` over JDBC
    (partitioning options may be passed in ``jdbc_properties``)."""
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, name, properties=jdbc_properties or {})
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """A parameterised SQL query over registered views, as a DataFrame."""
    return spark.sql(query, args=args or {})


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the Parquet data ``path`` exists, on whatever file system it
    names.  Only a missing path counts as absent: any other failure to read is
    raised, so that it never passes for an empty table."""
    try:
        spark.read.schema("_any int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``<root>/<name>.parquet`` exists; see ``path_exists``."""
    return path_exists(spark, table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with a table's declared schema."""
    return spark.createDataFrame([], SCHEMAS[name])


class TableSet:
    """Lazy accessor for the tables under one root folder.

    ``TableSet(spark, root).ohlcv`` is a fresh scan each time it is used, so
    Catalyst prunes columns and pushes filters separately for every consumer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
