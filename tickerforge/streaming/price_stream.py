"""Structured Streaming price ingest: every landed file reaches the stored bars and returns at once.

Landed bar files are read as a file stream. Each micro-batch is normalised,
reduced to the largest ``seq`` per key and appended to the daily tables'
changes (see ``sources.daily``), where across all batches the largest ``seq``
counts. Then the returns of the tickers in the batch are computed anew. The
result depends neither on file order nor on trigger size; a micro-batch that
is replayed after a restart appends rows that are there already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.operators.keyed import latest_by
from tickerforge.operators.returns import returns_of_all_bars
from tickerforge.session import cut_lineage
from tickerforge.sources.bars import BAR_COLUMNS, normalise_landed_bars
from tickerforge.sources.daily import KEY, DailyTable
from tickerforge.sources.tables import BAR_BATCHES


def promote_batch(batch: DataFrame, root: str, changes: str) -> None:
    """Append one micro-batch's bars, and the returns of its tickers. No anomaly gate: every arrival counts."""
    bars, returns = (DailyTable(batch.sparkSession, root, n, changes) for n in ("ohlcv", "daily_log_returns"))
    dated = normalise_landed_bars(batch).filter(F.col("trade_date").isNotNull())
    winners = cut_lineage(latest_by(dated, KEY, F.col("seq"), columns=["seq", *BAR_COLUMNS]))
    if winners.isEmpty():
        return
    bars.append(winners)
    returns.append(returns_of_all_bars(bars.rows(tickers=winners.select("ticker").distinct())))


def start_price_stream(spark: SparkSession, landing: str, root: str, changes: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest from ``landing``, a folder of Parquet files, a single file or a pattern."""
    reader = spark.readStream.schema(BAR_BATCHES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(landing).writeStream.foreachBatch(
        lambda batch, _: promote_batch(batch, root, changes)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
