"""Security master: build, clean, enrich and retire the ticker universe.

Every function maps current tables (and landed vendor rows) to a result or
to the next state of a table.  Lookups that pick "the first/last row per
ticker" are grouped ``min_by``/``max_by`` aggregates (map-side combined), and
every membership test is a ``left_semi``/``left_anti`` join, which - unlike
``NOT IN`` - never needs the whole other side on one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.functions.core import is_blank, parse_iso_date, strip_ws
from tickerforge.functions.tickers import (
    KNOWN_JUNK,
    common_stock_keep,
    legacy_common_stock_keep,
    orphan_reason,
)
from tickerforge.operators.keyed import insert_if_absent, latest_by, upsert
from tickerforge.operators.renames import judge_renames, stored_tickers

AS_OF = dt.date(2025, 1, 2)
US_EXCHANGES = ("NYSE", "NASDAQ", "NYSE ARCA", "BATS")
SYMBOL_COLUMNS = [
    "ticker", "company_name", "exchange", "asset_type", "is_etf", "start_date",
    "end_date", "is_active", "date_loaded",
]
STOCK_COLUMNS = ["ticker", "company_name", "industry", "sector", "exchange"]
EXCLUDED_COLUMNS = ["ticker", "reason", "date_excluded"]


def _date(d) -> Column:
    return F.lit(d).cast("date")


def _nullif_empty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


# --------------------------------------------------------------------------
# Listing -> universe
# --------------------------------------------------------------------------


def first_listing_rows(listings: DataFrame) -> DataFrame:
    """Per non-NULL listing ticker, the row with the smallest ``seq``."""
    return latest_by(listings.filter(F.col("ticker").isNotNull()), "ticker",
                     F.col("seq"), keep="first")


def common_stock_filter(listings: DataFrame, rules: str = "current",
                        fix_j: bool = False) -> DataFrame:
    """Listing rows that are common stocks, ETFs or indices."""
    if rules == "current":
        keep = common_stock_keep("ticker", "assetType", fix_j=fix_j)
    elif rules == "legacy":
        keep = legacy_common_stock_keep("ticker")
    else:
        raise ValueError(f"unknown rule set {rules!r}")
    return listings.filter(keep).select("seq", "ticker", "assetType")


def build_universe(listings: DataFrame, include_delisted: bool = True,
                   filter_junk: bool = True) -> DataFrame:
    """The tradable universe: US exchanges or indices, active or delisted
    since 2015, junk tickers removed, the smallest-seq row per ticker."""
    asset_type = F.lower("assetType")
    active = F.when(F.col("isActive") == F.lit(False), 0).otherwise(1).cast("short")
    end_parsed = parse_iso_date("endDate")
    rows = listings.filter(
        F.col("exchange").isin(*US_EXCHANGES) | (F.lower("assetType") == "index")
    ).withColumn("_active", active)
    alive = F.col("_active") == 1
    if include_delisted:
        alive = alive | (end_parsed >= _date("2015-01-01"))
    rows = rows.filter(F.coalesce(alive, F.lit(False)))
    if filter_junk:
        rows = rows.filter(common_stock_keep("ticker", "assetType"))
    shaped = rows.select(
        "seq", "ticker",
        F.when(F.col("name").isNotNull(), strip_ws("name")).alias("company_name"),
        "exchange",
        asset_type.alias("asset_type"),
        parse_iso_date("startDate").alias("start_date"),
        F.when(F.col("_active") == 1, F.lit(None).cast("date")).otherwise(end_parsed)
        .alias("end_date"),
        F.col("_active").alias("is_active"),
        F.when(asset_type == "etf", 1).otherwise(0).cast("short").alias("is_etf"),
    )
    return latest_by(shaped, "ticker", F.col("seq"), keep="first").select(
        "ticker", "company_name", "exchange", "asset_type", "start_date", "end_date",
        "is_active", "is_etf",
    )


def normalize_symbols(symbols: DataFrame) -> DataFrame:
    """Empty text becomes NULL and NULL flags become 0; idempotent."""
    out = symbols
    for c in ("company_name", "exchange", "asset_type"):
        out = out.withColumn(c, _nullif_empty(c))
    for c in ("is_etf", "is_active"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("short"))
    return out


def relabel_etfs(symbols: DataFrame, manual: Iterable[str] = ()) -> DataFrame:
    """Stocks named like funds (`` etf `` inside or ``etf`` at the end, any
    case) and manually listed tickers become ETFs."""
    name = F.lower("company_name")
    by_name = (F.col("asset_type") == "stock") & name.isNotNull() & (
        name.contains(" etf ") | name.endswith("etf"))
    manual = list(manual)
    hit = F.coalesce(by_name, F.lit(False))
    if manual:
        hit = hit | F.col("ticker").isin(manual)
    return symbols.select(
        "ticker",
        F.when(hit, F.lit("etf")).otherwise(F.col("asset_type")).alias("asset_type"),
        F.when(hit, F.lit(1)).otherwise(F.col("is_etf")).cast("short").alias("is_etf"),
    )


def usable_name(name: str | Column, mode: str = "daily") -> Column:
    n = F.col(name) if isinstance(name, str) else name
    if mode == "first_load":
        return n.isNotNull()
    if mode != "daily":
        raise ValueError(f"unknown mode {mode!r}")
    return F.coalesce(n.isNotNull() & (n != "") & (F.lower(n) != "null"), F.lit(False))


def split_named(symbols: DataFrame, mode: str = "daily") -> DataFrame:
    """Each symbol with a flag telling a usable company name from junk."""
    return symbols.select("ticker", "company_name",
                          usable_name("company_name", mode).alias("usable"))


def quote_names(company_meta: DataFrame) -> DataFrame:
    """Per ticker the smallest-seq quote row with a non-NULL long name."""
    rows = company_meta.filter((F.col("source") == "quote") & F.col("longName").isNotNull())
    return latest_by(rows.select("ticker", "seq", "longName"), "ticker", F.col("seq"),
                     columns=["longName"], keep="first").withColumnRenamed("longName", "lookup_name")


def fill_names(symbols: DataFrame, names: DataFrame) -> DataFrame:
    """NULL (not blank) names filled from a ``(ticker, lookup_name)`` lookup."""
    j = symbols.select("ticker", "company_name").join(names, "ticker", "left")
    filled = F.col("company_name").isNull() & F.col("lookup_name").isNotNull()
    return j.select(
        "ticker",
        F.coalesce("company_name", "lookup_name").alias("company_name"),
        filled.alias("filled"),
    )


def quote_attributes(company_meta: DataFrame) -> DataFrame:
    """Per ticker the largest-seq quote row."""
    quotes = company_meta.filter(F.col("source") == "quote")
    return latest_by(quotes.drop("source", "profile"), "ticker", F.col("seq"))


def profile_attributes(company_meta: DataFrame) -> DataFrame:
    """Per ticker the largest-seq profile row's first array element."""
    profiles = company_meta.filter(F.col("source") == "profile").select(
        "ticker", "seq", F.try_element_at("profile", F.lit(1)).alias("first"))
    latest = latest_by(profiles, "ticker", F.col("seq"), columns=["first"])
    return latest.select("ticker", F.col("first.sector").alias("fb_sector"),
                         F.col("first.industry").alias("fb_industry"),
                         F.col("first").isNotNull().alias("has_profile"))


def enrich_classification(stocks: DataFrame, company_meta: DataFrame) -> DataFrame:
    """Sector and industry from the latest quote; where the industry is NULL
    or blank, NULL fields (not blank ones) take the latest profile's values."""
    primary = quote_attributes(company_meta).select(
        "ticker", F.col("sector").alias("p_sector"), F.col("industry").alias("p_industry"))
    fallback = profile_attributes(company_meta)
    j = stocks.select("ticker").join(primary, "ticker", "left").join(fallback, "ticker", "left")
    need = is_blank("p_industry")
    return j.select(
        "ticker",
        F.when(need, F.coalesce("p_sector", "fb_sector")).otherwise(F.col("p_sector"))
        .alias("sector"),
        F.when(need, F.coalesce("p_industry", "fb_industry")).otherwise(F.col("p_industry"))
        .alias("industry"),
    )


def patch_classification(stocks: DataFrame, company_meta: DataFrame) -> DataFrame:
    """Stocks with a NULL sector or industry take both values from the
    latest profile when that profile has either."""
    patch = profile_attributes(company_meta)
    j = stocks.select("ticker", "sector", "industry").join(patch, "ticker", "left")
    apply = (F.col("sector").isNull() | F.col("industry").isNull()) & (
        F.col("fb_sector").isNotNull() | F.col("fb_industry").isNotNull())
    apply = F.coalesce(apply, F.lit(False))
    return j.select(
        "ticker",
        F.when(apply, F.col("fb_sector")).otherwise(F.col("sector")).alias("sector"),
        F.when(apply, F.col("fb_industry")).otherwise(F.col("industry")).alias("industry"),
    )


def new_tickers(listings: DataFrame, symbols: DataFrame, excluded: DataFrame,
                stocks: DataFrame) -> DataFrame:
    """Listing tickers neither known nor excluded, and stock symbols that
    have no stocks row, as ``(kind, ticker)``."""
    listed = listings.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    fresh = listed.join(symbols.select("ticker"), "ticker", "left_anti").join(
        excluded.select("ticker"), "ticker", "left_anti")
    missing = symbols.filter(F.col("asset_type") == "stock").select("ticker").join(
        stocks.select("ticker"), "ticker", "left_anti")
    return fresh.select(F.lit("listing").alias("kind"), "ticker").unionByName(
        missing.select(F.lit("stock").alias("kind"), "ticker")).distinct()


def metadata_rows(company_meta: DataFrame) -> DataFrame:
    """Quote and profile payloads as flat company attributes; empty
    payloads are skipped."""
    quote_fields = ["longName", "shortName", "quoteType", "industry", "sector", "exchange"]
    quote_empty = F.lit(True)
    for f in quote_fields:
        quote_empty = quote_empty & F.col(f).isNull()
    is_quote = F.col("source") == "quote"
    is_profile = F.col("source") == "profile"
    profile_empty = F.coalesce(F.size("profile") <= 0, F.lit(True)) | F.col("profile").isNull()
    first = F.try_element_at("profile", F.lit(1))
    rows = company_meta.filter(
        (is_quote & ~quote_empty) | (is_profile & ~profile_empty))
    name = F.when(F.col("longName").isNull() | (F.col("longName") == ""),
                  F.col("shortName")).otherwise(F.col("longName"))
    return rows.select(
        "seq", "ticker", "source",
        F.when(is_quote, name).alias("company_name"),
        F.when(is_quote, F.when(F.col("quoteType") == "ETF", 1).otherwise(0))
        .cast("short").alias("is_etf"),
        F.when(is_quote, F.col("industry")).otherwise(first.getField("industry"))
        .alias("industry"),
        F.when(is_quote, F.col("sector")).otherwise(first.getField("sector")).alias("sector"),
        F.when(is_quote, F.col("exchange")).alias("exchange"),
    )


# --------------------------------------------------------------------------
# Keyed writes on the master tables
# --------------------------------------------------------------------------


def upsert_symbols(symbols: DataFrame, batch: DataFrame, as_of: dt.date = AS_OF
                   ) -> tuple[DataFrame, DataFrame]:
    """``(next_symbols, rejects)``: normalised batch rows overwrite every
    attribute and get ``date_loaded = as_of``; NULL tickers are rejected."""
    rejects = batch.filter(F.col("ticker").isNull()).withColumn("reason", F.lit("null_ticker"))
    rows = normalize_symbols(
        batch.filter(F.col("ticker").isNotNull()).withColumn("date_loaded", _date(as_of))
    ).select(*SYMBOL_COLUMNS)
    return upsert(symbols.select(*SYMBOL_COLUMNS), rows, "ticker"), rejects


def stock_batch(company_meta: DataFrame) -> DataFrame:
    """Per ticker the latest quote row, if it is an equity, as a stocks row."""
    q = quote_attributes(company_meta).filter(F.col("quoteType") == "EQUITY")
    name = F.when(F.col("longName").isNull() | (F.col("longName") == ""),
                  F.col("shortName")).otherwise(F.col("longName"))
    return q.select("ticker", name.alias("company_name"), "industry", "sector", "exchange")


def upsert_stocks(stocks: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(next_stocks, rejects)``; a NULL company name is rejected."""
    rejects = batch.filter(F.col("company_name").isNull()).withColumn(
        "reason", F.lit("null_company_name"))
    good = batch.filter(F.col("company_name").isNotNull()).select(*STOCK_COLUMNS)
    return upsert(stocks.select(*STOCK_COLUMNS), good, "ticker"), rejects


def exclude_tickers(excluded: DataFrame, tickers: DataFrame, reason: str,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Add tickers to the deny list; the first reason recorded stays."""
    rows = tickers.select("ticker").distinct().select(
        "ticker", F.lit(reason).alias("reason"), _date(as_of).alias("date_excluded"))
    return insert_if_absent(excluded.select(*EXCLUDED_COLUMNS), rows, "ticker")


def nameless_symbols(symbols: DataFrame) -> DataFrame:
    return symbols.filter(~usable_name("company_name", "daily")).select("ticker")


def sync_listing(symbols: DataFrame, listings: DataFrame) -> DataFrame:
    """Deactivate vanished symbols, turn NULL ``is_active`` to 1 and insert
    newly listed tickers."""
    listing = first_listing_rows(listings)
    keys = listing.select("ticker", F.lit(True).alias("_listed"))
    stored = symbols.select(*SYMBOL_COLUMNS).join(keys, "ticker", "left").withColumn(
        "is_active",
        F.when(F.col("_listed").isNull(), F.lit(0))
        .when(F.col("is_active").isNull(), F.lit(1))
        .otherwise(F.col("is_active")).cast("short"),
    ).select(*SYMBOL_COLUMNS)
    asset_type = F.lower("assetType")
    new = listing.join(symbols.select("ticker"), "ticker", "left_anti").select(
        "ticker",
        F.col("name").alias("company_name"),
        "exchange",
        asset_type.alias("asset_type"),
        F.when(asset_type.isin("fund", "trust"), F.lit(0)).cast("short").alias("is_etf"),
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(1).cast("short").alias("is_active"),
        F.lit(None).cast("date").alias("date_loaded"),
    )
    return stored.unionByName(new)


def apply_delistings(symbols: DataFrame, listings: DataFrame, as_of: dt.date = AS_OF
                     ) -> DataFrame:
    """Symbols the listing now shows inactive get ``is_active 0`` and
    ``end_date = as_of``; other matched ones with a listing end date take
    the listing's flag and end date.  Returns the full next symbols table."""
    listing = first_listing_rows(listings).select(
        "ticker",
        F.when(F.col("isActive") == F.lit(False), 0).otherwise(1).alias("l_active"),
        F.col("endDate").alias("l_end_raw"),
    )
    listing = listing.withColumn(
        "l_end", F.when(F.col("l_active") == 1, F.lit(None).cast("date"))
        .otherwise(parse_iso_date("l_end_raw")))
    j = symbols.select(*SYMBOL_COLUMNS).join(listing, "ticker", "left")
    matched = F.col("l_active").isNotNull()
    newly = matched & F.coalesce((F.col("is_active") == 1) & (F.col("l_active") == 0),
                                 F.lit(False))
    other = matched & ~newly & F.col("l_end").isNotNull()
    return j.select(
        *[c for c in SYMBOL_COLUMNS if c not in ("end_date", "is_active")],
        F.when(newly, _date(as_of)).when(other, F.col("l_end")).otherwise(F.col("end_date"))
        .alias("end_date"),
        F.when(newly, F.lit(0)).when(other, F.col("l_active")).otherwise(F.col("is_active"))
        .cast("short").alias("is_active"),
    ).select(*SYMBOL_COLUMNS)


def deactivate_stale(symbols: DataFrame, ohlcv: DataFrame, as_of: dt.date = AS_OF,
                     days: int = 30) -> DataFrame:
    """Active non-index symbols loaded before ``as_of - days`` with no bar on
    or after that cutoff become inactive, ending on their last bar (or
    ``as_of`` without bars).  Returns the full next symbols table."""
    cutoff = _date(as_of - dt.timedelta(days=days))
    last = ohlcv.groupBy("ticker").agg(F.max("trade_date").alias("_last"))
    j = symbols.select(*SYMBOL_COLUMNS).join(last, "ticker", "left")
    stale = F.coalesce(
        (F.col("is_active") == 1)
        & F.col("asset_type").isNotNull() & (F.col("asset_type") != "index")
        & (F.col("date_loaded") < cutoff)
        & (F.col("_last").isNull() | (F.col("_last") < cutoff)),
        F.lit(False),
    )
    return j.select(
        *[c for c in SYMBOL_COLUMNS if c not in ("end_date", "is_active")],
        F.when(stale, F.coalesce("_last", _date(as_of))).otherwise(F.col("end_date"))
        .alias("end_date"),
        F.when(stale, F.lit(0)).otherwise(F.col("is_active")).cast("short").alias("is_active"),
    ).select(*SYMBOL_COLUMNS)


def unclassified_stocks(stocks: DataFrame, symbols: DataFrame, mode: str = "daily"
                        ) -> DataFrame:
    """Stocks missing required classification, with whether they are symbols."""
    if mode == "daily":
        fails = is_blank("industry")
    elif mode == "first_load":
        fails = is_blank("industry") | is_blank("sector")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    bad = stocks.filter(fails).select("ticker").distinct()
    known = symbols.select("ticker").distinct().withColumn("in_symbols", F.lit(True))
    return bad.join(known, "ticker", "left").select(
        "ticker", F.coalesce("in_symbols", F.lit(False)).alias("in_symbols"))


def purge_unclassified(stocks: DataFrame, symbols: DataFrame, excluded: DataFrame,
                       mode: str = "daily", as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Next stocks, symbols and deny list after removing unclassified stocks."""
    failing = unclassified_stocks(stocks, symbols, mode)
    out = {
        "purged": failing,
        "stocks": stocks.join(failing.select("ticker"), "ticker", "left_anti"),
        "symbols": symbols.join(failing.select("ticker"), "ticker", "left_anti"),
        "excluded_tickers": excluded,
    }
    if mode == "daily":
        out["excluded_tickers"] = exclude_tickers(excluded, failing, "no_industry_data", as_of)
    return out


def seed_indices(symbols: DataFrame, listings: DataFrame, as_of: dt.date = AS_OF
                 ) -> DataFrame:
    """Listed indices missing from the master, as new active index rows."""
    idx = listings.filter(F.lower("assetType") == "index")
    cand = first_listing_rows(idx).join(symbols.select("ticker"), "ticker", "left_anti")
    return cand.select(
        "ticker",
        F.when(F.col("name").isNotNull(), strip_ws("name")).alias("company_name"),
        "exchange",
        F.lit("index").alias("asset_type"),
        F.lit(0).cast("short").alias("is_etf"),
        F.lit(1).cast("short").alias("is_active"),
        _date(as_of).alias("date_loaded"),
    )


def index_placeholder_mapping(new_indices: DataFrame) -> DataFrame:
    """One ``index_mapping`` row per new index with an open ETF ticker."""
    return new_indices.select(F.col("ticker").alias("index_ticker"),
                              F.lit(None).cast("string").alias("etf_ticker"))


def append_symbols(symbols: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert rows (missing columns NULL) for tickers the master lacks."""
    full = rows.select(*[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(symbols.schema[c].dataType).alias(c)
        for c in SYMBOL_COLUMNS])
    return insert_if_absent(symbols.select(*SYMBOL_COLUMNS), full, "ticker")


def quarantine_orphans(stocks: DataFrame, symbols: DataFrame, excluded: DataFrame,
                       as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Orphaned stocks rows (no symbol) classified as junk patterns or share
    classes, moved to the deny list and out of stocks."""
    orphans = stocks.select("ticker").join(symbols.select("ticker"), "ticker", "left_anti")
    found = orphans.select("ticker", orphan_reason("ticker").alias("reason")).filter(
        F.col("reason").isNotNull()).distinct()
    rows = found.select("ticker", "reason", _date(as_of).alias("date_excluded"))
    next_excluded = insert_if_absent(excluded.select(*EXCLUDED_COLUMNS), rows, "ticker")
    junk = found.filter(F.col("reason") == "orphaned_junk_pattern").select("ticker")
    share_class = next_excluded.filter(F.col("reason") == "orphaned_share_class").select("ticker")
    next_stocks = stocks.join(junk.unionByName(share_class), "ticker", "left_anti")
    return {"orphans": found, "excluded_tickers": next_excluded, "stocks": next_stocks}


def restore_orphans(stocks: DataFrame, symbols: DataFrame, excluded: DataFrame,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Active stock symbols re-created for orphans that are not excluded."""
    cand = stocks.join(symbols.select("ticker"), "ticker", "left_anti").join(
        excluded.select("ticker"), "ticker", "left_anti")
    return cand.select(
        "ticker", "company_name", "exchange",
        F.lit("stock").alias("asset_type"),
        F.lit(0).cast("short").alias("is_etf"),
        F.lit(1).cast("short").alias("is_active"),
        _date(as_of).alias("date_loaded"),
    )


def quarantine_tickers(tables: dict[str, DataFrame], bad: DataFrame, reason: str,
                       as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """For corrupt tickers ``bad(ticker, end_date)``: exclude them, delete
    their bars, returns and stock rows, and deactivate their symbols with the
    given end date."""
    keys = bad.select("ticker").distinct()
    out = dict(tables)
    out["excluded_tickers"] = exclude_tickers(tables["excluded_tickers"], keys, reason, as_of)
    for name in ("ohlcv", "daily_log_returns", "stocks"):
        if name in tables:
            out[name] = tables[name].join(keys, "ticker", "left_anti")
    ends = bad.select("ticker", F.col("end_date").alias("_end"), F.lit(True).alias("_bad"))
    s = tables["symbols"].select(*SYMBOL_COLUMNS).join(ends, "ticker", "left")
    out["symbols"] = s.select(
        *[c for c in SYMBOL_COLUMNS if c not in ("end_date", "is_active")],
        F.when(F.col("_bad"), F.col("_end")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(F.col("_bad"), F.lit(0)).otherwise(F.col("is_active")).cast("short")
        .alias("is_active"),
    ).select(*SYMBOL_COLUMNS)
    return out


def weekend_bar_tickers(ohlcv: DataFrame) -> DataFrame:
    """Tickers with bars dated on a Saturday or Sunday, with the last
    weekday bar as the end date to record when they are retired."""
    flagged = ohlcv.groupBy("ticker").agg(
        F.count_if(F.dayofweek("trade_date").isin(1, 7)).alias("weekend_bars"),
        F.max(F.when(~F.dayofweek("trade_date").isin(1, 7), F.col("trade_date")))
        .alias("end_date"),
    )
    return flagged.filter(F.col("weekend_bars") > 0).select("ticker", "end_date", "weekend_bars")


def reinstate_tickers(excluded: DataFrame, stocks: DataFrame, rows: DataFrame
                      ) -> dict[str, DataFrame]:
    """Lift the exclusions of ``rows`` (stocks-shaped) and put the stock rows
    back; rows already in stocks stay as stored."""
    keys = rows.select("ticker").distinct()
    return {
        "excluded_tickers": excluded.join(keys, "ticker", "left_anti"),
        "stocks": insert_if_absent(stocks.select(*STOCK_COLUMNS), rows.select(*STOCK_COLUMNS),
                                   "ticker"),
    }


def rename_tickers(tables: dict[str, DataFrame], renames: DataFrame) -> dict[str, DataFrame]:
    """Apply ``renames(old_ticker, new_ticker)`` to every given table's
    ``ticker`` column.  The rename list is bounded by hand-curated changes,
    yet it is joined (not broadcast-forced) so its size never matters."""
    r = renames.select(F.col("old_ticker").alias("ticker"), "new_ticker").dropDuplicates(["ticker"])
    out = {}
    for name, df in tables.items():
        cols = df.columns
        out[name] = df.join(r, "ticker", "left").withColumn(
            "ticker", F.coalesce("new_ticker", "ticker")).select(*cols)
    return out


def accepted_renames(tables: Iterable[DataFrame], requests: DataFrame) -> DataFrame:
    """``(old_ticker, new_ticker)`` of the ``requests`` that can be applied to ``tables``.

    New tickers are trimmed and upper-cased. Chains and swaps are accepted;
    see ``renames.judge_renames`` for what is refused. Requests for tickers
    that are stored nowhere are left out.
    """
    stored = stored_tickers(tables)
    asked = requests.select("old_ticker", F.upper(F.trim("new_ticker")).alias("new_ticker"))
    return judge_renames(asked, stored).filter("refused IS NULL").join(
        stored.withColumnRenamed("ticker", "old_ticker"), "old_ticker", "left_semi").select("old_ticker", "new_ticker")


def register_adrs(whitelist: DataFrame, symbols: DataFrame, stocks: DataFrame,
                  adrs: DataFrame, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Add foreign listings ``adrs(ticker, company_name, country, sector,
    notes)`` as active OTC stocks, industry set to sector, to the whitelist,
    symbols and stocks; existing rows stay."""
    wl = adrs.select("ticker", "company_name", "country", "sector", "notes",
                     _date(as_of).alias("date_added"))
    sym = adrs.select(
        "ticker", "company_name", F.lit("OTC").alias("exchange"),
        F.lit("stock").alias("asset_type"), F.lit(0).cast("short").alias("is_etf"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(1).cast("short").alias("is_active"), _date(as_of).alias("date_loaded"))
    stk = adrs.select("ticker", "company_name", F.col("sector").alias("industry"), "sector",
                      F.lit("OTC").alias("exchange"))
    return {
        "adr_whitelist": insert_if_absent(whitelist, wl.select(*whitelist.columns), "ticker"),
        "symbols": insert_if_absent(symbols.select(*SYMBOL_COLUMNS), sym, "ticker"),
        "stocks": insert_if_absent(stocks.select(*STOCK_COLUMNS), stk.select(*STOCK_COLUMNS),
                                   "ticker"),
    }


def fundamentals_targets(stocks: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Stocks that are not whitelisted foreign listings."""
    return stocks.join(whitelist.select("ticker"), "ticker", "left_anti")


# --------------------------------------------------------------------------
# Purges
# --------------------------------------------------------------------------

PURGE_RULES = ("excluded", "mutual_fund", "nameless", "warrant_like", "known_junk",
               "share_class")


def purge_symbols(symbols: DataFrame, stocks: DataFrame, excluded: DataFrame,
                  rules: Iterable[str] = PURGE_RULES, ticker: str | None = None,
                  loaded_on: dt.date | str | None = None, fix_j: bool = False
                  ) -> dict[str, DataFrame]:
    """Delete tickers matching any chosen rule from symbols, and excluded ones from stocks too.

    The other rules judge the symbol alone; a stock left without its symbol is
    for the orphan rules to settle.

    Rules: ``excluded`` (on the deny list), ``mutual_fund`` (asset type),
    ``nameless`` (NULL, empty or ``null`` name), ``warrant_like`` (over four
    characters ending in U, W or R), ``known_junk``, ``share_class`` (
    a hyphen and a capital letter at the end); ``ticker`` and
    ``loaded_on`` add one named ticker or one load date.  NULL rule results
    never delete.  Returns the purged ``(ticker, rule)`` rows and both tables.
    """
    rules = set(rules)
    known_stocks = stocks.select("ticker")
    tests: list[tuple[str, Column]] = []
    if "mutual_fund" in rules:
        tests.append(("mutual_fund", F.lower("asset_type") == "mutual fund"))
    if "nameless" in rules:
        tests.append(("nameless", ~usable_name("company_name", "daily")))
    if "warrant_like" in rules:
        tests.append(("warrant_like", (F.length("ticker") > 4) & F.col("ticker").rlike("[UWR]$")))
    if "known_junk" in rules:
        tests.append(("known_junk", F.col("ticker").isin(*KNOWN_JUNK)))
    if "share_class" in rules:
        # A hyphen and one capital letter at the end. Unless ``fix_j`` is
        # set, the bare ticker ``J`` is caught in place of the ending ``-J``.
        share = F.col("ticker").rlike("-[A-Z]$" if fix_j else "-[A-IK-Z]$")
        if not fix_j:
            share = share | (F.col("ticker") == "J")
        tests.append(("share_class", share))
    if ticker is not None:
        tests.append(("named", F.col("ticker") == ticker))
    if loaded_on is not None:
        tests.append(("load_date", F.col("date_loaded") == _date(loaded_on)))
    rule = F.lit(None).cast("string")
    for name, test in reversed(tests):
        rule = F.when(F.coalesce(test, F.lit(False)), F.lit(name)).otherwise(rule)
    hits = symbols.select("ticker", rule.alias("rule")).filter(F.col("rule").isNotNull())
    if "excluded" in rules:
        stocks = stocks.join(excluded.select("ticker"), "ticker", "left_anti")
        ex = excluded.select("ticker").join(symbols.select("ticker"), "ticker", "left_semi")
        hits = hits.unionByName(ex.select("ticker", F.lit("excluded").alias("rule")))
        ex_stocks = excluded.select("ticker").join(known_stocks, "ticker", "left_semi")
        hits = hits.unionByName(ex_stocks.select("ticker", F.lit("excluded").alias("rule")))
    purged = latest_by(hits, "ticker", F.col("rule"), keep="first")
    keys = purged.select("ticker")
    return {
        "purged": purged,
        "symbols": symbols.join(keys, "ticker", "left_anti"),
        "stocks": stocks,
    }


# --------------------------------------------------------------------------
# Audits
# --------------------------------------------------------------------------


def whereabouts(symbols: DataFrame, stocks: DataFrame, excluded: DataFrame, next_symbols: DataFrame,
                next_stocks: DataFrame, next_excluded: DataFrame) -> DataFrame:
    """One row per ticker that a master table holds before or after a change,
    telling which tables held it and why it is excluded afterwards."""
    flags = ["was_symbol", "was_stock", "was_excluded", "is_symbol", "is_stock", "excluded"]
    tables = [symbols, stocks, excluded, next_symbols, next_stocks, next_excluded]
    rows = [df.select("ticker", (F.col("reason") if flag == "excluded" else F.lit(None)).cast("string").alias("reason"),
                      F.lit(flag).alias("held")) for flag, df in zip(flags, tables)]
    return reduce(DataFrame.union, rows).groupBy("ticker").agg(
        *[F.bool_or(F.col("held") == flag).alias(flag) for flag in flags if flag != "was_excluded"],
        F.min("reason").alias("reason"))


def reconcile_tables(symbols: DataFrame, stocks: DataFrame, excluded: DataFrame,
                     listings: DataFrame, company_meta: DataFrame) -> DataFrame:
    """``(check, ticker)`` findings across the master tables and listing."""
    listing = first_listing_rows(listings).select(
        "ticker", F.lower("assetType").alias("l_type"))
    sym = symbols.select("ticker", "company_name", "asset_type", "is_active")
    checks = [
        ("dropped_listing",
         sym.filter(F.col("is_active") == 1).join(listing, "ticker", "left_anti")),
        ("new_listing", listing.join(sym, "ticker", "left_anti")),
        ("recoverable_name",
         sym.filter(F.col("company_name").isNull()).join(
             company_meta.filter((F.col("source") == "quote") & F.col("longName").isNotNull()),
             "ticker", "left_semi")),
        ("type_mismatch",
         sym.join(listing, "ticker").filter(F.col("asset_type") != F.col("l_type"))),
        ("missing_stock_row",
         sym.filter(F.col("asset_type") == "stock").join(stocks, "ticker", "left_anti")),
        ("orphan_stock", stocks.join(sym, "ticker", "left_anti")),
        ("excluded_present",
         excluded.join(sym, "ticker", "left_semi").select("ticker").unionByName(
             excluded.join(stocks, "ticker", "left_semi").select("ticker"))),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check"), "ticker")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def universe_profile(symbols: DataFrame) -> DataFrame:
    """Row counts per value of asset type, exchange, ETF flag and active
    flag, with NULL and blank name counts; one grouped pass over the table."""
    dims = ["asset_type", "exchange", "is_etf", "is_active"]
    stacked = symbols.select(
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
            for d in dims])).alias("kv"),
        F.col("company_name"),
    )
    blank = F.col("company_name").isNotNull() & (strip_ws("company_name") == "")
    return stacked.groupBy(F.col("kv.dimension").alias("dimension"),
                           F.col("kv.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("company_name").isNull()).alias("null_names"),
        F.count_if(blank).alias("blank_names"),
    )


def check_constraints(symbols: DataFrame, stocks: DataFrame, excluded: DataFrame,
                      ohlcv: DataFrame, fundamentals: DataFrame | None = None) -> DataFrame:
    """Primary-key, not-null and bar-to-symbol foreign-key violations as
    ``(table_name, check, ticker, trade_date, n)``; with ``fundamentals`` its
    ticker-to-symbol foreign key is checked too."""
    date_null = F.lit(None).cast("date")
    parts = []
    for name, df in (("symbols", symbols), ("stocks", stocks), ("excluded_tickers", excluded)):
        dup = df.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
            F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(dup.select(F.lit(name).alias("table_name"),
                                F.lit("duplicate_key").alias("check"), "ticker",
                                date_null.alias("trade_date"), "n"))
        nk = df.filter(F.col("ticker").isNull()).agg(F.count(F.lit(1)).alias("n")).filter(
            F.col("n") > 0)
        parts.append(nk.select(F.lit(name).alias("table_name"), F.lit("null_key").alias("check"),
                               F.lit(None).cast("string").alias("ticker"),
                               date_null.alias("trade_date"), "n"))
    nn = stocks.filter(F.col("company_name").isNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"))
    parts.append(nn.select(F.lit("stocks").alias("table_name"), F.lit("null_name").alias("check"),
                           "ticker", date_null.alias("trade_date"), "n"))
    keyed = ohlcv.filter(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
    dup = keyed.groupBy("ticker", "trade_date").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > 1)
    parts.append(dup.select(F.lit("ohlcv").alias("table_name"),
                            F.lit("duplicate_key").alias("check"), "ticker", "trade_date", "n"))
    nk = ohlcv.filter(F.col("ticker").isNull() | F.col("trade_date").isNull()).agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0)
    parts.append(nk.select(F.lit("ohlcv").alias("table_name"), F.lit("null_key").alias("check"),
                           F.lit(None).cast("string").alias("ticker"),
                           date_null.alias("trade_date"), "n"))
    # Pre-aggregate bars per ticker before the anti-join, so the join sees
    # one row per ticker instead of one per bar.
    per_ticker = ohlcv.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"))
    fk = per_ticker.join(symbols.select("ticker"), "ticker", "left_anti")
    parts.append(fk.select(F.lit("ohlcv").alias("table_name"),
                           F.lit("missing_symbol").alias("check"), "ticker",
                           date_null.alias("trade_date"), "n"))
    if fundamentals is not None:
        per = fundamentals.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
            F.count(F.lit(1)).alias("n"))
        fk = per.join(symbols.select("ticker"), "ticker", "left_anti")
        parts.append(fk.select(F.lit("fundamentals").alias("table_name"),
                               F.lit("missing_symbol").alias("check"), "ticker",
                               date_null.alias("trade_date"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_vendor_metadata(base: DataFrame, other: DataFrame) -> dict[str, DataFrame]:
    """Merge two vendors' symbol metadata on the upper-cased ticker.

    ``other`` wins name, flags and dates; ``base`` wins the asset type.  Where
    tickers of ``other`` differ in case alone, the first in sort order counts,
    so each ``base`` row stays one.  Only stocks, ETFs and indices are kept.  Returns the merged rows and the
    tickers still lacking a name, sector or industry.
    """
    b = base.withColumn("_key", F.upper("ticker"))
    o = other.select(F.upper("ticker").alias("_key"),
                     *[F.col(c).alias(f"o_{c}") for c in other.columns])
    o = latest_by(o, "_key", o.columns[1:], keep="first").drop("o_ticker")
    j = b.join(o, "_key", "left")

    def pick(c):
        oc = f"o_{c}"
        if oc in j.columns and c in b.columns:
            return F.coalesce(F.col(oc), F.col(c)).alias(c)
        if oc in j.columns:
            return F.col(oc).alias(c)
        return F.col(c)

    wins_other = ["company_name", "is_etf", "is_active", "start_date", "end_date", "sector",
                  "industry", "exchange"]
    cols = ["ticker"] + [pick(c) for c in wins_other if c in b.columns or f"o_{c}" in j.columns]
    if "asset_type" in b.columns:
        cols.append(F.coalesce(F.col("asset_type"), F.col("o_asset_type")).alias("asset_type")
                    if "o_asset_type" in j.columns else F.col("asset_type"))
    merged = j.select(*cols)
    if "asset_type" in merged.columns:
        merged = merged.filter(F.lower("asset_type").isin("stock", "etf", "index"))
    need = [c for c in ("company_name", "sector", "industry") if c in merged.columns]
    missing_test = F.lit(False)
    for c in need:
        missing_test = missing_test | is_blank(c)
    missing = merged.filter(missing_test).select("ticker")
    return {"merged": merged, "missing": missing}
