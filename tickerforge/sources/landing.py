"""Readers for vendor payloads landed as files.

Vendor responses are landed as JSON (or CSV) files; payloads fetched per
ticker are landed under ``ticker=<value>/`` folders so the ticker comes from
the path through partition discovery.  Every reader passes an explicit
schema and stamps every row with its own ``seq``: the file's modification
time, then the row's place in the file. A later delivery of the same key
therefore wins in the keyed writes downstream, and so does a later row.
The output of each reader has the shape of the matching stored landing
table (``listings``, ``bar_batches``, ``company_meta``, ``statements``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.sources.tables import (
    BAR_BATCHES,
    COMPANY_META,
    LISTINGS,
    PROFILE,
    STATEMENT_MEASURES,
    STATEMENTS,
)


def _without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])


def _seq() -> F.Column:
    """Seconds since 2020 in the upper bits; below them the start of the file
    split in bytes plus the row's number in it, which grows along the file."""
    seconds = F.unix_seconds(F.col("_metadata.file_modification_time")) - 1_577_836_800
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.shiftleft(seconds, 33) + F.col("_metadata.file_block_start") + row


def read_ticker_listing(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The vendor's ticker listing; ``isActive`` may be absent (active)."""
    schema = _without(LISTINGS, "seq")
    df = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        df = df.option("header", True)
    df = df.load(path)
    return df.select(_seq().alias("seq"), *[F.col(f.name) for f in schema.fields])


def read_price_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Daily bar payloads landed under ``ticker=<value>/`` folders."""
    schema = _without(BAR_BATCHES, "seq", "ticker")
    df = spark.read.schema(schema.add("ticker", T.StringType())).json(path)
    return df.select(_seq().alias("seq"), *[F.col(f.name) for f in BAR_BATCHES.fields
                                            if f.name != "seq"])


def read_company_meta(spark: SparkSession, quote_path: str | None = None,
                      profile_path: str | None = None) -> DataFrame:
    """Quote metadata objects and company-profile arrays, landed per ticker,
    as ``company_meta`` rows (``source`` tells them apart)."""
    parts = []
    quote_fields = ["longName", "shortName", "quoteType", "industry", "sector", "exchange"]
    if quote_path:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in quote_fields]
                              + [T.StructField("ticker", T.StringType())])
        q = spark.read.schema(schema).json(quote_path)
        parts.append(q.select(_seq().alias("seq"), "ticker", F.lit("quote").alias("source"),
                              *quote_fields, F.lit(None).cast(PROFILE).alias("profile")))
    if profile_path:
        # Each profile file holds one JSON array; it is read whole as text
        # (one small file per ticker) and parsed with an explicit schema.
        p = spark.read.option("wholetext", True).text(profile_path)
        p = p.withColumn("ticker", F.regexp_extract(
            F.col("_metadata.file_path"), r"ticker=([^/]+)/", 1))
        parts.append(p.select(
            _seq().alias("seq"), "ticker", F.lit("profile").alias("source"),
            *[F.lit(None).cast("string").alias(c) for c in quote_fields],
            F.from_json("value", PROFILE).alias("profile")))
    if not parts:
        raise ValueError("give a quote path, a profile path or both")
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out.select(*[f.name for f in COMPANY_META.fields])


def read_statement_payloads(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One statement kind (``income``, ``balance`` or ``cashflow``) landed as
    JSON records with vendor field names."""
    schema = _without(STATEMENTS, "seq", "statement")
    df = spark.read.schema(schema).json(path)
    return df.select(_seq().alias("seq"), F.lit(kind).alias("statement"),
                     "symbol", "date", "fillingDate", "period", "reportedCurrency",
                     *STATEMENT_MEASURES)


def read_company_names(spark: SparkSession, path: str) -> DataFrame:
    """``(seq, ticker, company_name)`` from per-ticker metadata objects landed
    under ``ticker=<value>/``.  An object without a ``name`` key gives
    ``''``; a ``name`` that is JSON null stays NULL."""
    raw = spark.read.option("wholetext", True).text(path)
    has_name = F.array_contains(F.json_object_keys("value"), F.lit("name"))
    name = F.from_json("value", "name string").getField("name")
    return raw.select(
        _seq().alias("seq"),
        F.regexp_extract(F.col("_metadata.file_path"), r"ticker=([^/]+)/", 1).alias("ticker"),
        F.when(has_name, name).otherwise(F.lit("")).alias("company_name"),
    )
