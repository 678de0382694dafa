"""Account exports are read once, and long expressions are not repeated by later filters."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tickerforge.functions.core import lenient_number
from tickerforge.sources.tables import SCHEMAS

HEADER = "Date\tAction\tSecurity\tQuote/Price\tShares\tCommission\tCash"
# Made up for the test.
LINES = [HEADER, "1/3/2022\tBought\tAcorn Ltd\t10\t5\t0\t", "1/4/2022\tSold\tAcorn Ltd\t12\t8\t1\t",
         "1/5/2022\tBought\tAcorn Ltd\t11\t2\t0\t", "1/6/2022\tDiv\tAcorn Ltd\t\t\t\t", "\t\t\t\t\t\t3.5"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("exports"))
    day = dt.date(2022, 1, 5)
    tables = {
        "ledger_lines": [("A", "A/1.tsv", i, bytearray(x, "latin-1")) for i, x in enumerate(LINES, 1)],
        "security_map": [(1, "Acorn Ltd", "ACO")],
        "ohlcv": [("ACO", day, 11.0, 11.0, 11.0, 11.0, 11.0, 100, 0.0, 1.0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_numbers_are_read_between_white_space(spark):
    texts = {"1,234.5": 1234.5, "  -7\t": -7.0, "+.5e1": 5.0, "3.": 3.0, ",1,": 1.0, "": None, ",": None, ".": None,
             "1d": None, "nan": None, "1 2": None, ", 12": None, "1.2.3": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
