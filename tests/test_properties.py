"""Properties: results ignore input partitioning, returns telescope, ticker
rules agree with a plain-Python statement of them, and no plan carries a
Python UDF or a Cartesian product."""

import math
import re

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickerforge.operators import returns as ret
from tickerforge.plans import master
from tickerforge.sources.tables import TableSet


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_log_returns_telescope(spark, sf_mid):
    t = TableSet(spark, sf_mid)
    sums = {r.ticker: r.s for r in ret.log_returns(t.ohlcv).groupBy("ticker").agg(
        F.sum("log_return").alias("s")).collect()}
    ends = t.ohlcv.filter(F.col("price_close") > 0).groupBy("ticker").agg(
        F.min_by("price_close", "trade_date").alias("first"),
        F.max_by("price_close", "trade_date").alias("last"),
        F.count(F.lit(1)).alias("n")).filter("n > 1").collect()
    assert ends
    for r in ends:
        assert sums[r.ticker] == pytest.approx(math.log(r["last"] / r["first"]), abs=1e-9)


TICKER_CHARS = st.sampled_from(list("ABCJPRUWZ0129-./ a"))
