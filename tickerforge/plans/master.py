"""Security-master and price-maintenance jobs over a folder of tables.

Each public function takes ``(spark, data_dir)`` and returns the lazy
DataFrame the job produces: a report, or the next state of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.operators import adjustments, gaps
from tickerforge.operators import prices as px
from tickerforge.operators import universe as uv
from tickerforge.operators.renames import judge_renames, rename_requests, renamed_rows, stored_tickers
from tickerforge.sources.bars import read_price_bars
from tickerforge.sources.tables import TableSet

AS_OF = uv.AS_OF


# ---- prices ---------------------------------------------------------------

def bar_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    bars, _ = read_price_bars(TableSet(spark, data_dir).bar_batches)
    return bars


def bar_batch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = read_price_bars(TableSet(spark, data_dir).bar_batches)
    return rejects


def price_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.price_batch_validation(TableSet(spark, data_dir).bar_batches)


def price_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return px.price_promotion(t.ohlcv, t.bar_batches)


def price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted bars of every ticker with a split or dividend, restated for all later ones."""
    return adjustments.restate_prices(price_promotion(spark, data_dir)).select(
        "ticker", "trade_date", *adjustments.RESTATED, "close_total")


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's missing trading days as ranges, and how many of them landed bars can fill."""
    t = TableSet(spark, data_dir)
    return gaps.backfill_plan(t.ohlcv, t.bar_batches, t.symbols)


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that the landed bar batch holds more than once, with their number of rows."""
    return px.duplicated_batch_keys(TableSet(spark, data_dir).bar_batches)


def next_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.next_load_date(TableSet(spark, data_dir).ohlcv)


def date_range_delete(spark: SparkSession, data_dir: str, start="2024-12-16",
                      end="2024-12-20") -> DataFrame:
    return px.delete_date_range(TableSet(spark, data_dir).ohlcv, start, end)


def price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.price_targets(TableSet(spark, data_dir).symbols)


def closed_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return px.closed_market_rows(t.ohlcv, px.default_closed_dates(spark))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.daily_coverage(TableSet(spark, data_dir).ohlcv)


def bad_close_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.bad_close_sample(TableSet(spark, data_dir).ohlcv)


def last_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return px.last_trade_report(t.symbols, t.ohlcv)


def symbols_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return px.symbols_without_prices(t.symbols, t.ohlcv)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.check_constraints(t.symbols, t.stocks, t.excluded_tickers, t.ohlcv)


# ---- universe -------------------------------------------------------------

def universe_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv.build_universe(TableSet(spark, data_dir).listings)


def common_stock_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv.common_stock_filter(TableSet(spark, data_dir).listings)


def symbol_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv.normalize_symbols(TableSet(spark, data_dir).symbols).select(*uv.SYMBOL_COLUMNS)


def etf_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv.relabel_etfs(TableSet(spark, data_dir).symbols)


def name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv.split_named(TableSet(spark, data_dir).symbols)


def name_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.fill_names(t.symbols, uv.quote_names(t.company_meta))


def classification_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.enrich_classification(t.stocks, t.company_meta)


def classification_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.patch_classification(t.stocks, t.company_meta)


def new_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.new_tickers(t.listings, t.symbols, t.excluded_tickers, t.stocks)


def metadata_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv.metadata_rows(TableSet(spark, data_dir).company_meta)


def symbol_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    nxt, _ = uv.upsert_symbols(t.symbols, uv.build_universe(t.listings), AS_OF)
    return nxt


def stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    nxt, _ = uv.upsert_stocks(t.stocks, uv.stock_batch(t.company_meta))
    return nxt


def ticker_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.exclude_tickers(t.excluded_tickers, uv.nameless_symbols(t.symbols),
                              "no_company_name", AS_OF)


def listing_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.sync_listing(t.symbols, t.listings)


def delisting_update(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.apply_delistings(t.symbols, t.listings, AS_OF).select(
        "ticker", "is_active", "end_date")


def stale_symbol_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.deactivate_stale(t.symbols, t.ohlcv, AS_OF).select(
        "ticker", "is_active", "end_date")


def unclassified_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.unclassified_stocks(t.stocks, t.symbols, "daily")


def symbol_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers the purge rules delete from the master tables, with the rule."""
    t = TableSet(spark, data_dir)
    return uv.purge_symbols(t.symbols, t.stocks, t.excluded_tickers)["purged"]


def index_seeding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.seed_indices(t.symbols, t.listings, AS_OF)


def orphan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.quarantine_orphans(t.stocks, t.symbols, t.excluded_tickers, AS_OF)["orphans"]


def orphan_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.restore_orphans(t.stocks, t.symbols, t.excluded_tickers, AS_OF)


def ticker_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with bars on weekends are judged corrupt: the next symbols
    table after excluding them, deleting their rows and deactivating them."""
    t = TableSet(spark, data_dir)
    bad = uv.weekend_bar_tickers(t.ohlcv)
    tables = {"symbols": t.symbols, "stocks": t.stocks, "ohlcv": t.ohlcv,
              "excluded_tickers": t.excluded_tickers}
    out = uv.quarantine_tickers(tables, bad, "corrupt_weekend_data", AS_OF)
    return out["symbols"]


def table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return uv.reconcile_tables(t.symbols, t.stocks, t.excluded_tickers, t.listings,
                               t.company_meta)


def universe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv.universe_profile(TableSet(spark, data_dir).symbols)


def vendor_metadata_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the listing vendor's universe with the quote vendor's metadata:
    the quote vendor wins names, flags and classification, the listing keeps
    the asset type."""
    t = TableSet(spark, data_dir)
    base = uv.build_universe(t.listings)
    quotes = uv.quote_attributes(t.company_meta)
    name = F.when(F.col("longName").isNull() | (F.col("longName") == ""),
                  F.col("shortName")).otherwise(F.col("longName"))
    other = quotes.select(
        "ticker", name.alias("company_name"),
        F.when(F.col("quoteType").isNull(), None)
        .when(F.col("quoteType") == "ETF", 1).otherwise(0).cast("short").alias("is_etf"),
        "sector", "industry", "exchange")
    return uv.merge_vendor_metadata(base, other)["merged"]


# ---- the curator's requests on single tickers -------------------------------

def _requests(t: TableSet, action: str) -> DataFrame:
    """One request of the kind for each ticker: the first in the order of its columns."""
    rows = t.ticker_requests.filter((F.col("action") == action) & F.col("ticker").isNotNull())
    return rows.groupBy("ticker").agg(F.min(F.struct(*rows.columns)).alias("r")).select("r.*")


def adr_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks after registering the requested foreign listings; nameless ones are left out."""
    t = TableSet(spark, data_dir)
    adrs = _requests(t, "adr").filter(F.col("company_name").isNotNull())
    return uv.register_adrs(t.adr_whitelist, t.symbols, t.stocks, adrs)["stocks"]


def ticker_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the requested renames change: table_name, old_ticker, new_ticker."""
    t = TableSet(spark, data_dir)
    tables = {"adr_whitelist": t.adr_whitelist, "symbols": t.symbols, "stocks": t.stocks}
    asked = t.ticker_requests.filter("action = 'rename'").withColumnRenamed("ticker", "old_ticker")
    renames = uv.accepted_renames(tables.values(), asked)
    changed = [df.select(F.lit(name).alias("table_name"), F.col("ticker").alias("old_ticker")).join(
        renames, "old_ticker").select("table_name", "old_ticker", "new_ticker") for name, df in tables.items()]
    return changed[0].union(changed[1]).union(changed[2])


def rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars that the requested renames carry over to new tickers."""
    t = TableSet(spark, data_dir)
    stored = stored_tickers([t.ohlcv, t.symbols, t.stocks, t.adr_whitelist])
    accepted = judge_renames(rename_requests(t.ticker_requests), stored).filter("refused IS NULL")
    moved = renamed_rows(t.ohlcv, accepted)
    return moved.select("ticker", "trade_date", "old_ticker", *[c for c in t.ohlcv.columns if c not in (
        "ticker", "trade_date")])


def ticker_reinstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks after lifting the requested exclusions, whose rows come back.

    Requests for tickers that are not excluded, or without a company name, change nothing."""
    t = TableSet(spark, data_dir)
    picks = _requests(t, "reinstate").filter(F.col("company_name").isNotNull()).join(
        t.excluded_tickers.select("ticker"), "ticker", "left_semi")
    return uv.reinstate_tickers(t.excluded_tickers, t.stocks, picks)["stocks"]
