"""Ticker renames applied as one mapping, so that chains and swaps keep every row."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.session import cut_lineage


def stored_tickers(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [t.select("ticker") for t in tables]).filter("ticker IS NOT NULL").distinct()


def rename_requests(ticker_requests: DataFrame) -> DataFrame:
    return ticker_requests.filter("action = 'rename'").select(F.col("ticker").alias("old_ticker"), "new_ticker")


def judge_renames(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """``old_ticker``, ``new_ticker`` and ``refused``, the reason or NULL, for each different request.

    ``requests`` holds ``old_ticker`` and ``new_ticker``; those without a new
    ticker, or with the same one, ask for nothing and are left out. Refused are
    requests for a ticker that is wanted twice (``wanted_twice``), for one
    ticker with several new ones (``two_names``), and for a ticker that stays
    in use (``in_use``): it is in ``stored(ticker)``, and no accepted request
    renames it away. In a chain the answer to a request hangs on the next one;
    each round looks twice as far ahead. What stays open then are circles,
    which can all move at once.
    """
    asked = requests.select("old_ticker", "new_ticker").filter(
        "old_ticker IS NOT NULL AND trim(new_ticker) <> '' AND new_ticker <> old_ticker").distinct()
    wanted = asked.groupBy("new_ticker").agg(F.count("*").alias("wanted"))
    names = asked.groupBy("old_ticker").agg(F.count("*").alias("names"))
    known = stored.select(F.col("ticker").alias("new_ticker"), F.lit(True).alias("in_use"))
    state = asked.join(wanted, "new_ticker").join(names, "old_ticker").join(known, "new_ticker", "left").select(
        "old_ticker", "new_ticker", F.when(F.col("wanted") > 1, "wanted_twice").when(F.col("names") > 1, "two_names")
        .when(F.col("in_use").isNull(), "").alias("verdict"), F.col("new_ticker").alias("ahead"))
    open_before = None
    while True:
        state = cut_lineage(state)
        still_open = state.filter("verdict IS NULL").count()
        if still_open in (0, open_before):
            return state.select("old_ticker", "new_ticker", F.nullif("verdict", F.lit("")).alias("refused"))
        open_before = still_open
        # Several requests for one ticker are all refused alike, so any of them speaks for it.
        following = state.groupBy(F.col("old_ticker").alias("ahead")).agg(
            F.first(F.struct("verdict", "ahead")).alias("next"))
        answer = (F.when(F.col("next").isNull() | (F.col("next.verdict") != ""), "in_use")
                  .otherwise(F.col("next.verdict")))
        state = state.join(following, "ahead", "left").select(
            "old_ticker", "new_ticker", F.coalesce("verdict", answer).alias("verdict"),
            F.coalesce("next.ahead", "ahead").alias("ahead"))


def renamed_rows(table: DataFrame, renames: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ticker changes by ``renames(old_ticker, new_ticker)``, with ``old_ticker`` added."""
    moved = table.withColumnRenamed("ticker", "old_ticker").join(renames.select("old_ticker", "new_ticker"), "old_ticker")
    return moved.withColumnRenamed("new_ticker", "ticker").select(*table.columns, "old_ticker")
