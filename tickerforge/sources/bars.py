"""Landed vendor bar payloads -> normalised daily bars.

The vendor delivers split-adjusted fields beside the raw close; stored bars
take the adjusted ones.  Rows whose date is NULL or unparseable can never be
bars and are split off as rejects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null, parse_date_prefix

BAR_COLUMNS = [
    "ticker", "trade_date", "price_open", "price_high", "price_low", "price_close",
    "close_unadj", "volume", "dividend", "split",
]

DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_END = dt.date(2025, 1, 1)


def normalise_landed_bars(landed: DataFrame) -> DataFrame:
    return landed.select(
        "seq",
        "ticker",
        "date",
        parse_date_prefix("date").alias("trade_date"),
        nan_to_null("adjOpen").alias("price_open"),
        nan_to_null("adjHigh").alias("price_high"),
        nan_to_null("adjLow").alias("price_low"),
        nan_to_null("adjClose").alias("price_close"),
        nan_to_null("close").alias("close_unadj"),
        F.col("adjVolume").alias("volume"),
        nan_to_null("divCash").alias("dividend"),
        nan_to_null("splitFactor").alias("split"),
    )


def read_price_bars(
    landed: DataFrame,
    tickers: Iterable[str] | DataFrame | None = None,
    start: dt.date | str | None = DEFAULT_START,
    end: dt.date | str | None = DEFAULT_END,
) -> tuple[DataFrame, DataFrame]:
    """``(bars, rejects)`` for the landed rows of ``tickers`` between ``start``
    and ``end`` inclusive.

    ``bars`` has one row per distinct landed row: only exact repeats, which
    share their ``seq`` as well, collapse.  ``tickers`` may be a list (a
    small literal set) or a one-column DataFrame, which is applied as a
    semi-join so the set can be as large as the universe.
    """
    rows = landed
    if isinstance(tickers, DataFrame):
        rows = rows.join(tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct(),
                         "ticker", "left_semi")
    elif tickers is not None:
        rows = rows.filter(F.col("ticker").isin(list(tickers)))
    norm = normalise_landed_bars(rows).distinct()
    rejects = norm.filter(F.col("trade_date").isNull()).select(
        "seq", "ticker",
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .otherwise(F.lit("unparseable_date")).alias("reason"),
    )
    bars = norm.filter(F.col("trade_date").isNotNull())
    if start is not None:
        bars = bars.filter(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        bars = bars.filter(F.col("trade_date") <= F.lit(end).cast("date"))
    return bars.select("seq", *BAR_COLUMNS), rejects


def validation_batch(landed: DataFrame) -> DataFrame:
    """Every landed row with a parseable date, repeats included, as
    ``(ticker, trade_date, close, high, low, volume)`` for validation."""
    return (
        normalise_landed_bars(landed)
        .filter(F.col("trade_date").isNotNull())
        .select("ticker", "trade_date", F.col("price_close").alias("close"),
                F.col("price_high").alias("high"), F.col("price_low").alias("low"), "volume")
    )
