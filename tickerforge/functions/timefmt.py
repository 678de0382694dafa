"""Date and time text formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.functions.core import computed_once


def parse_mdy(c: str | Column) -> Column:
    """``M/D/YYYY`` text (one- or two-digit month and day) as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "M/d/yyyy"))


def with_zoned_iso(df: DataFrame, mdy: Column, hhmmss: Column, tz: str,
                   name: str = "date") -> DataFrame:
    """``df`` plus column ``name``: a local date and wall-clock time in zone ``tz``
    as ISO-8601 text with the zone's offset on that day, e.g.
    ``2024-03-08T09:31:00-05:00``; NULL for an unparseable date.

    The offset is the difference between the wall-clock timestamp and the
    same instant converted to UTC, so no session time zone is involved.
    The text is computed once, so that later filters on it do not repeat the
    time-zone arithmetic.
    """
    return computed_once(with_zoned_day(df, parse_mdy(mdy), hhmmss, tz, name), name)


def with_zoned_day(df: DataFrame, day: Column, hhmmss: Column, tz: str, name: str = "date") -> DataFrame:
    """``with_zoned_iso`` for a date, as an ordinary column: it costs nothing where nobody reads it.

    The intermediate values are staged as columns, so that the text's parts do not repeat them.
    """
    staged = df.withColumn("_zd", day).withColumn("_zt", hhmmss)
    part = F.split(F.col("_zt"), ":")
    staged = staged.withColumn("_zl", F.try_make_timestamp_ntz(
        F.year("_zd"), F.month("_zd"), F.dayofmonth("_zd"),
        part[0].cast("int"), part[1].cast("int"), part[2].cast("int")))
    staged = staged.withColumn("_zm", F.timestamp_diff(
        "MINUTE", F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("_zl")), F.col("_zl")))
    m = F.col("_zm")
    text = F.concat(
        F.col("_zd").cast("string"), F.lit("T"), F.col("_zt"),
        F.when(m < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((F.abs(m) / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
        F.lpad((F.abs(m) % 60).cast("string"), 2, "0"))
    return staged.withColumn(name, F.when(F.col("_zl").isNotNull(), text)).drop("_zd", "_zt", "_zl", "_zm")
