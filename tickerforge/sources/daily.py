"""Daily tables that grow by appending: a load writes its own rows and nothing else.

A daily table is keyed by ``(ticker, trade_date)``. Beside the table as stored
there may be a changes folder, an ordinary Parquet table partitioned by month
to which each load appends. For a key the row with the largest ``seq`` (its
order of arrival) counts, of equals the one loaded last, and any of them
before the stored row. So a load that is repeated changes nothing, rows may
arrive in any order, and a reader of recent days opens recent months only.

``write_table`` with :meth:`DailyTable.rows` makes one plain table of all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.operators.keyed import latest_by, upsert
from tickerforge.sources.tables import SCHEMAS, empty_table, path_exists, read_table, table_exists
from tickerforge.sources.writers import nan_free

KEY = ["ticker", "trade_date"]


class DailyTable:
    """The table ``name`` as stored in ``root``, and what later loads appended in ``changes``."""

    def __init__(self, spark: SparkSession, root: str, name: str, changes: str | None = None):
        self.spark, self.root, self.name = spark, root, name
        self.changes = f"{changes.rstrip('/')}/{name}" if changes else None
        self.columns = SCHEMAS[name].names

    def stored(self) -> DataFrame:
        if table_exists(self.spark, self.root, self.name):
            return read_table(self.spark, self.root, self.name)
        return empty_table(self.spark, self.name)

    def appended(self, since: dt.date | None = None) -> DataFrame | None:
        """The row that counts for each appended key from ``since`` on, with its ``seq``."""
        if not self.changes or not path_exists(self.spark, self.changes):
            return None
        fields = [*SCHEMAS[self.name].fields, T.StructField("seq", T.LongType()),
                  T.StructField("loaded_at", T.TimestampType()), T.StructField("month", T.StringType())]
        rows = self.spark.read.schema(T.StructType(fields)).parquet(self.changes)
        if since:
            rows = rows.filter((F.col("month") >= f"{since:%Y-%m}") & (F.col("trade_date") >= since))
        return latest_by(rows, KEY, ["seq", "loaded_at"], [*self.columns, "seq"])

    def rows(self, since: dt.date | None = None, tickers: DataFrame | None = None) -> DataFrame:
        """The current rows, all or those from ``since`` on, of all tickers or of ``tickers(ticker)``."""
        parts = [self.stored(), self.appended(since)]
        if since:
            parts[0] = parts[0].filter(F.col("trade_date") >= since)
        if tickers is not None:
            parts = [p and p.join(tickers, "ticker", "left_semi") for p in parts]
        stored, appended = parts
        return stored if appended is None else upsert(stored, appended.select(*self.columns), KEY)

    def append(self, rows: DataFrame) -> None:
        """Let ``rows``, one a key, count from now on. Without a ``seq`` of their own
        they get the largest so far, so only later arrivals replace them."""
        seq = F.col("seq") if "seq" in rows.columns else F.lit(self._last_seq())
        month = F.date_format("trade_date", "yyyy-MM").alias("month")
        # Ranges divide a large month over many tasks and keep the files of a small load few.
        nan_free(rows.select(*self.columns, seq.alias("seq"), F.current_timestamp().alias("loaded_at"), month)
                 ).repartitionByRange("month", "ticker").sortWithinPartitions("month", "ticker", "trade_date").write.mode(
            "append").partitionBy("month").parquet(self.changes)

    def _last_seq(self) -> int:
        if not path_exists(self.spark, self.changes):
            return 0
        return self.spark.read.schema("seq long").parquet(self.changes).agg(F.max("seq")).first()[0] or 0

    def newest_day(self) -> dt.date | None:
        """The newest date of any current row; None in an empty table."""
        days = [self.stored().agg(F.max("trade_date")).first()[0]]
        if self.changes and path_exists(self.spark, self.changes):
            months = self.spark.read.parquet(self.changes)
            last = months.agg(F.max("month")).first()[0]
            days.append(months.filter(F.col("month") == last).agg(F.max("trade_date")).first()[0])
        return max((d for d in days if d), default=None)
