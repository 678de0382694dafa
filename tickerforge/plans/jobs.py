"""End-to-end jobs: first load, daily maintenance, fundamentals refresh,
price backfill and the streaming price ingest.

Each ``*_job`` reads the current tables from ``source_dir`` and, when
``target_dir`` is given, writes the next state of every table it changes
there (never into the folder it reads, nor over existing tables).  Loads of
daily bars may append to a ``changes`` folder instead, so that they write no
more than what is new.  Between other stages the jobs cut lineage in the
cluster's shared checkpoint folder, so a lost executor recomputes one stage
instead of the whole run.  The ``(spark, data_dir)`` functions at the
bottom return the job's main table without writing anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.operators import adjustments, gaps
from tickerforge.operators import fundamentals as fund
from tickerforge.operators import prices as px
from tickerforge.operators import returns as ret
from tickerforge.operators import universe as uv
from tickerforge.operators.keyed import insert_if_absent, upsert
from tickerforge.operators.renames import judge_renames, rename_requests, stored_tickers
from tickerforge.session import cut_lineage
from tickerforge.sources.bars import DEFAULT_START, read_price_bars
from tickerforge.sources.daily import DailyTable
from tickerforge.sources.tables import TableSet, empty_table, path_exists, read_table, table_exists
from tickerforge.sources.writers import shared_folder, write_table
from tickerforge.streaming import price_stream as ps

AS_OF = uv.AS_OF
NO_LIMIT = 2**31 - 1
KEY = ["ticker", "trade_date"]


def _stored(t: TableSet, name: str) -> DataFrame:
    """A stored table, or an empty one with its schema when absent."""
    if table_exists(t.spark, t.root, name):
        return t.get(name)
    return empty_table(t.spark, name)


def _write_all(tables: dict[str, DataFrame], target_dir: str | None) -> None:
    if target_dir:
        for name, df in tables.items():
            write_table(df, target_dir, name)


class PriceState:
    """Stored bars and returns during a load, and where their next state goes.

    With a ``changes`` folder a load appends its own rows there, and only
    recent months are read for recent returns (see ``sources.daily``). With a
    ``target_dir`` alone whole tables are written to it, and what derives from
    the bars reads the new files. With neither the next state stays a plan.
    """

    def __init__(self, spark: SparkSession, source_dir: str, target_dir: str | None, changes: str | None):
        self.target_dir, self.changes = target_dir, changes
        self.bars = DailyTable(spark, source_dir, "ohlcv", changes)
        self.returns = DailyTable(spark, source_dir, "daily_log_returns", changes)

    def load(self, admitted: DataFrame, old: DataFrame | None = None) -> DataFrame:
        """All bars after ``admitted`` (one a key, with ``seq``) replace or join those stored, or ``old``."""
        if self.changes:
            self.bars.append(admitted)
            return self.bars.rows()
        nxt = upsert(self.bars.stored() if old is None else old, admitted, KEY)
        if not self.target_dir:
            return nxt
        write_table(nxt, self.target_dir, "ohlcv")
        return read_table(nxt.sparkSession, self.target_dir, "ohlcv")

    def recent(self, bars: DataFrame, days: int) -> DataFrame:
        """``bars`` of the last ``days`` days; of a table with changes only the months in question are opened."""
        newest = self.bars.newest_day() if self.changes else None
        return self.bars.rows(newest - dt.timedelta(days)) if newest else bars

    def refresh_recent_returns(self, bars: DataFrame, days: int = 10) -> DataFrame:
        """All returns after those of the last ``days`` days were computed anew."""
        fresh = ret.log_returns_incremental(self.recent(bars, days), days)
        if not self.changes:
            return upsert(self.returns.stored(), fresh, KEY)
        self.returns.append(fresh)
        return self._known_returns()

    def refresh_returns_of(self, bars: DataFrame, tickers: DataFrame) -> DataFrame:
        """All returns after the whole history of ``tickers(ticker)`` was computed anew."""
        if not self.changes:
            return self.returns.stored().join(tickers, "ticker", "left_anti").unionByName(
                ret.log_returns(bars.join(tickers, "ticker", "left_semi")))
        self.returns.append(ret.returns_of_all_bars(self.bars.rows(tickers=tickers)))
        return self._known_returns()

    def _known_returns(self) -> DataFrame:
        return self.returns.rows().filter("log_return IS NOT NULL")

    def write(self, tables: dict[str, DataFrame]) -> None:
        """Write the other tables; bars are written already, and returns too where changes are kept."""
        done = {"ohlcv", "daily_log_returns"} if self.changes else {"ohlcv"}
        _write_all({n: df for n, df in tables.items() if n not in done}, self.target_dir)


def stock_rows(symbols: DataFrame, company_meta: DataFrame) -> DataFrame:
    """Stocks rows for stock symbols, classified from vendor metadata."""
    stocks = symbols.filter(F.col("asset_type") == "stock").select(
        "ticker", "company_name", "exchange")
    cls = uv.enrich_classification(stocks, company_meta)
    return stocks.join(cls, "ticker", "left").select(*uv.STOCK_COLUMNS)


# --------------------------------------------------------------------------
# Fundamentals
# --------------------------------------------------------------------------


def fundamentals_refresh_job(spark: SparkSession, source_dir: str,
                             target_dir: str | None = None, limit_annual: int | None = None,
                             limit_quarterly: int | None = None,
                             targets: DataFrame | None = None) -> dict[str, DataFrame]:
    """Merge landed statements into stored fundamentals by key, then rebuild
    the ratio and per-share tables; tickers with no joined period are
    returned as rejects.  With limits, only each ticker's newest fiscal years
    and quarters per statement kind are taken, as a request with those
    limits would return them (5 and 20 on a first load, 1 and 2 daily); a
    frequency without a limit stays whole.  ``targets(ticker)`` limits the load
    to those tickers and adds a ``load_report`` on each."""
    t = TableSet(spark, source_dir)
    statements = t.statements
    if targets is not None:
        statements = statements.join(targets.select(F.col("ticker").alias("symbol")), "symbol", "left_semi")
    if limit_annual is not None or limit_quarterly is not None:
        kept = fund.statement_ingest(
            statements, *[NO_LIMIT if n is None else n for n in (limit_annual, limit_quarterly)])
        statements = statements.join(kept.select("statement", "symbol", "seq"),
                                     ["statement", "symbol", "seq"], "left_semi")
    merged = fund.merge_statements(statements)
    stored = _stored(t, "fundamentals")
    nxt = cut_lineage(upsert(stored, merged, fund.KEY))
    out = {
        "fundamentals": nxt,
        "fundamental_ratios": fund.fundamental_ratios(nxt, t.ohlcv, "exact"),
        "fundamental_per_share": fund.fundamental_per_share(nxt),
        "statement_rejects": fund.statement_rejects(statements, merged),
    }
    if targets is not None:
        out["load_report"] = fund.load_report(targets, statements, merged)
    _write_all(out, target_dir)
    return out


def fundamentals_maintenance_job(spark: SparkSession, source_dir: str, target_dir: str | None = None
                                 ) -> dict[str, DataFrame]:
    """The recurring load: the newest year and two quarters of every stock
    that is no whitelisted foreign listing."""
    t = TableSet(spark, source_dir)
    targets = uv.fundamentals_targets(t.stocks, t.adr_whitelist)
    return fundamentals_refresh_job(spark, source_dir, target_dir, 1, 2, targets)


# --------------------------------------------------------------------------
# Prices
# --------------------------------------------------------------------------


def _staged_bars(t: TableSet) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed batch reduced to one bar a key, what judges it, and the bars to promote."""
    staged = cut_lineage(px.staged_batch(t.bar_batches))
    validation = px.staged_validation(staged)
    passes = F.broadcast(validation.filter("passes").select("passes"))
    return staged, validation, staged.filter("inside").crossJoin(passes)


def price_promotion_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                        changes: str | None = None) -> dict[str, DataFrame]:
    """Validate the landed batch, promote it, and refresh recent returns.

    The batch is read once: its bars are staged with the counts that judge them."""
    state = PriceState(spark, source_dir, target_dir, changes)
    staged, validation, admitted = _staged_bars(TableSet(spark, source_dir))
    bars = state.load(admitted)
    repeated = staged.filter("landed_rows > 1").select("ticker", "trade_date", F.col("landed_rows").alias("n"))
    out = {"price_validation": validation, "duplicate_bars": repeated, "ohlcv": bars,
           "daily_log_returns": state.refresh_recent_returns(bars)}
    state.write(out)
    return out


def price_backfill_job(spark: SparkSession, source_dir: str, tickers, start, end,
                       target_dir: str | None = None, changes: str | None = None) -> dict[str, DataFrame]:
    """Reload landed bars for a ticker set and date range, then recompute
    those tickers' returns over their whole history.

    ``tickers`` may also be a frame of ranges (ticker, first_day, last_day)
    that hold beside ``start`` and ``end``, such as a backfill plan."""
    state = PriceState(spark, source_dir, target_dir, changes)
    if isinstance(tickers, DataFrame):
        cohort = tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct()
    else:
        cohort = spark.createDataFrame([(x,) for x in tickers], "ticker string")
    ranges = tickers if isinstance(tickers, DataFrame) and "first_day" in tickers.columns else None
    bars = state.load(px.backfill_bars(TableSet(spark, source_dir).bar_batches, cohort, start, end, ranges))
    out = {"ohlcv": bars, "daily_log_returns": state.refresh_returns_of(bars, cohort)}
    state.write(out)
    return out


def price_restatement_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                          changes: str | None = None) -> dict[str, DataFrame]:
    """Promote the landed batch, restate the bars of every ticker with a split
    or dividend, and recompute the returns of these tickers."""
    state = PriceState(spark, source_dir, target_dir, changes)
    admitted = _staged_bars(TableSet(spark, source_dir))[2]
    if changes:
        # With their order of arrival, so that promoting the batch again does not undo the restatement.
        state.bars.append(admitted)
        promoted = state.bars.rows()
    else:
        promoted = upsert(state.bars.stored(), admitted, KEY)
    restated = cut_lineage(adjustments.restate_prices(promoted))
    bars = state.load(restated, promoted)
    out = {"restated_prices": restated, "ohlcv": bars,
           "daily_log_returns": state.refresh_returns_of(bars, restated.select("ticker").distinct())}
    state.write(out)
    return out


def gap_backfill_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                     changes: str | None = None) -> dict[str, DataFrame]:
    """Find the holes in every ticker's bars and fill what landed bars can fill."""
    t = TableSet(spark, source_dir)
    state = PriceState(spark, source_dir, target_dir, changes)
    plan = cut_lineage(gaps.backfill_plan(state.bars.rows(), t.bar_batches, t.symbols))
    out = price_backfill_job(spark, source_dir, plan.filter("landed_days > 0"), None, None, target_dir, changes)
    _write_all({"backfill_plan": plan}, target_dir)
    return {"backfill_plan": plan, **out}


def rename_job(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> dict[str, DataFrame]:
    """Apply the curator's rename requests to every table that knows the
    tickers, all at once; ``refused_renames`` gives a reason for each other one."""
    t = TableSet(spark, source_dir)
    masters = {n: t.get(n) for n in ("symbols", "stocks", "adr_whitelist", "ohlcv")}
    judged = judge_renames(rename_requests(t.ticker_requests), stored_tickers(masters.values()))
    derived = {n: _stored(t, n) for n in ("daily_log_returns", "fundamentals")}
    out = uv.rename_tickers({**masters, **derived}, judged.filter("refused IS NULL"))
    out["refused_renames"] = judged.filter("refused IS NOT NULL")
    _write_all(out, target_dir)
    return out


def price_stream_job(spark: SparkSession, source_dir: str, landing: str, state_dir: str | None = None,
                     files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Consume every landed bar file as a stream and return the bars and
    returns that it leaves.

    ``state_dir`` keeps the stream's checkpoint and the appended rows; a run
    with the same one goes on where the last stopped. ``landing`` may name a
    folder, a file or a pattern; one that does not exist yet changes nothing."""
    folder = state_dir or shared_folder(spark, "price-stream")
    state = PriceState(spark, source_dir, None, f"{folder}/changes")
    if path_exists(spark, landing):
        ps.start_price_stream(spark, landing, source_dir, state.changes, f"{folder}/checkpoint",
                              files_per_trigger).awaitTermination()
    return {"ohlcv": state.bars.rows(), "daily_log_returns": state._known_returns()}


# --------------------------------------------------------------------------
# Security master runs
# --------------------------------------------------------------------------


def initial_load_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                     as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """First load: universe with delisted names, names filled from quote
    metadata, nameless symbols dropped, stocks named and classified,
    unclassified ones purged, prices up to the day before ``as_of`` loaded for
    the survivors, delisted ones included, returns.  ``price_validation`` tells
    whether the landed bars passed their anomaly check; if not, none is loaded."""
    t = TableSet(spark, source_dir)
    universe = uv.build_universe(t.listings, include_delisted=True)
    named = uv.fill_names(universe, uv.quote_names(t.company_meta)).select(
        "ticker", F.col("company_name").alias("_filled"))
    universe = universe.join(named, "ticker").withColumn(
        "company_name", F.col("_filled")).drop("_filled")
    universe = universe.filter(uv.usable_name("company_name", "first_load"))
    symbols, _ = uv.upsert_symbols(empty_table(spark, "symbols"), universe, as_of)
    symbols = cut_lineage(symbols)
    stocks, _ = uv.upsert_stocks(empty_table(spark, "stocks"),
                                 stock_rows(symbols, t.company_meta))
    purge = uv.purge_unclassified(stocks, symbols, _stored(t, "excluded_tickers"),
                                  "first_load", as_of)
    symbols, stocks = cut_lineage(purge["symbols"]), cut_lineage(purge["stocks"])
    targets = symbols.filter(F.col("asset_type") != "index").select("ticker")
    history = t.ohlcv.join(targets, "ticker", "left_semi")
    bars, _ = read_price_bars(t.bar_batches, targets, end=as_of - dt.timedelta(1))
    gate = cut_lineage(px.anomaly_share_gate(bars))
    state = PriceState(spark, source_dir, target_dir, None)
    ohlcv = state.load(px.admitted_bars(bars, gate=gate), history)
    out = {"symbols": symbols, "stocks": stocks, "excluded_tickers": purge["excluded_tickers"],
           "ohlcv": ohlcv, "daily_log_returns": ret.log_returns(ohlcv), "price_validation": gate}
    state.write(out)
    return out


def daily_maintenance_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                          as_of: dt.date = AS_OF, changes: str | None = None) -> dict[str, DataFrame]:
    """Daily run: delistings, new symbols (named, relabelled, nameless ones
    excluded), new stocks classified and purged, new bars from the high-water
    mark, stale sweep and the 10-day returns refresh.  ``price_validation``
    tells whether the new bars passed their anomaly check; if not, none is loaded."""
    t = TableSet(spark, source_dir)
    excluded = t.excluded_tickers
    # 1. Delistings from the unfiltered listing.
    symbols = uv.apply_delistings(t.symbols, t.listings, as_of)
    # 2. New listing tickers, named from quote metadata, relabelled.
    universe = uv.build_universe(t.listings, include_delisted=False)
    fresh = universe.join(symbols.select("ticker"), "ticker", "left_anti").join(
        excluded.select("ticker"), "ticker", "left_anti")
    names = uv.fill_names(fresh, uv.quote_names(t.company_meta)).select(
        "ticker", F.col("company_name").alias("_filled"))
    fresh = fresh.join(names, "ticker").withColumn("company_name", F.col("_filled")).drop(
        "_filled")
    relabel = uv.relabel_etfs(fresh.withColumn("date_loaded", F.lit(None).cast("date")))
    fresh = fresh.drop("asset_type", "is_etf").join(relabel, "ticker")
    usable = uv.usable_name("company_name", "daily")
    excluded = uv.exclude_tickers(excluded, fresh.filter(~usable), "no_company_name", as_of)
    symbols, _ = uv.upsert_symbols(symbols, fresh.filter(usable), as_of)
    symbols = cut_lineage(symbols)
    # 3. New stocks, classified; only these are purged if unclassified.
    new_stock_syms = symbols.filter(F.col("asset_type") == "stock").join(
        t.stocks.select("ticker"), "ticker", "left_anti")
    new_stocks, _ = uv.upsert_stocks(empty_table(spark, "stocks"),
                                     stock_rows(new_stock_syms, t.company_meta))
    purge = uv.purge_unclassified(new_stocks, symbols, excluded, "daily", as_of)
    symbols = cut_lineage(purge["symbols"])
    stocks = cut_lineage(t.stocks.select(*uv.STOCK_COLUMNS).unionByName(
        purge["stocks"].select(*uv.STOCK_COLUMNS)))
    excluded = purge["excluded_tickers"]
    # 4. Bars from the high-water mark for the price targets.
    state = PriceState(spark, source_dir, target_dir, changes)
    newest = state.bars.newest_day()
    start = newest + dt.timedelta(1) if newest else DEFAULT_START
    targets = px.price_targets(symbols).select("ticker")
    bars, _ = read_price_bars(t.bar_batches, targets, start, as_of - dt.timedelta(1))
    gate = cut_lineage(px.anomaly_share_gate(bars))
    ohlcv = state.load(px.admitted_bars(bars, gate=gate))
    # 5. Stale sweep and returns refresh.
    symbols = uv.deactivate_stale(symbols, ohlcv, as_of)
    out = {"symbols": symbols, "stocks": stocks, "excluded_tickers": excluded, "ohlcv": ohlcv,
           "daily_log_returns": state.refresh_recent_returns(ohlcv), "price_validation": gate}
    state.write(out)
    return out


def symbol_upsert_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                      as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Upsert the listed universe into ``symbols``; rows without a ticker are rejected."""
    t = TableSet(spark, source_dir)
    symbols, rejects = uv.upsert_symbols(_stored(t, "symbols"), uv.build_universe(t.listings), as_of)
    out = {"symbols": symbols, "symbol_rejects": rejects}
    _write_all(out, target_dir)
    return out


def stock_upsert_job(spark: SparkSession, source_dir: str, target_dir: str | None = None
                     ) -> dict[str, DataFrame]:
    """Upsert the latest equity quotes into ``stocks``; nameless ones are rejected."""
    t = TableSet(spark, source_dir)
    stocks, rejects = uv.upsert_stocks(_stored(t, "stocks"), uv.stock_batch(t.company_meta))
    out = {"stocks": stocks, "stock_rejects": rejects}
    _write_all(out, target_dir)
    return out


def delisting_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                  as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Record in ``symbols`` what the listing shows as delisted."""
    t = TableSet(spark, source_dir)
    out = {"symbols": uv.apply_delistings(t.symbols, t.listings, as_of)}
    _write_all(out, target_dir)
    return out


def master_cleanup_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                       as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Clean the master tables: purge junk and unclassified tickers, settle
    stocks without a symbol (to the deny list, or back into symbols) and seed
    missing indices, each with an open ETF mapping.  ``cleanup_report`` tells
    where every ticker was before and is afterwards."""
    t = TableSet(spark, source_dir)
    purged = uv.purge_symbols(t.symbols, t.stocks, t.excluded_tickers)
    symbols, stocks = cut_lineage(purged["symbols"]), cut_lineage(purged["stocks"])
    classified = uv.purge_unclassified(stocks, symbols, t.excluded_tickers, "daily", as_of)
    symbols, stocks, excluded = (cut_lineage(classified[name])
                                 for name in ("symbols", "stocks", "excluded_tickers"))
    settled = uv.quarantine_orphans(stocks, symbols, excluded, as_of)
    stocks, excluded = cut_lineage(settled["stocks"]), cut_lineage(settled["excluded_tickers"])
    symbols = uv.append_symbols(symbols, uv.restore_orphans(stocks, symbols, excluded, as_of))
    indices = cut_lineage(uv.seed_indices(symbols, t.listings, as_of))
    symbols = cut_lineage(uv.append_symbols(symbols, indices))
    out = {
        "symbols": symbols, "stocks": stocks, "excluded_tickers": excluded,
        "index_mapping": insert_if_absent(_stored(t, "index_mapping"), uv.index_placeholder_mapping(indices),
                                          "index_ticker"),
        "cleanup_report": uv.whereabouts(t.symbols, t.stocks, t.excluded_tickers, symbols, stocks, excluded),
    }
    _write_all(out, target_dir)
    return out


def log_returns_job(spark: SparkSession, source_dir: str, target_dir: str | None = None
                    ) -> dict[str, DataFrame]:
    """Rebuild the daily log returns table from every stored bar."""
    t = TableSet(spark, source_dir)
    out = {"daily_log_returns": ret.log_returns(t.ohlcv)}
    _write_all(out, target_dir)
    return out


# --------------------------------------------------------------------------
# Orders
# --------------------------------------------------------------------------


def order_job(spark: SparkSession, source_dir: str, target_dir: str | None = None,
              log_dir: str | None = None, client_id: int | None = None) -> dict[str, DataFrame]:
    """Order plans -> tickets (with routing, currency and time in force) and
    rejects; with ``log_dir`` one audit line per ticket is appended there."""
    from tickerforge.operators import orders as od
    from tickerforge.sources.sheets import read_order_plans
    from tickerforge.sources.writers import append_text

    t = TableSet(spark, source_dir)
    tickets, rejects = od.prepare_orders(read_order_plans(t.sheet_cells))
    out = {"order_tickets": od.with_ticket_defaults(tickets), "order_rejects": rejects}
    _write_all(out, target_dir)
    if log_dir:
        append_text(od.audit_lines(tickets, client_id=client_id), log_dir)
    return out


# --------------------------------------------------------------------------
# Ledger conversion
# --------------------------------------------------------------------------


def convert_ledgers_job(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        dialect: int = 7, tz: str = "America/New_York",
                        daily_sum: bool = False, exports_dir: str | None = None,
                        map_file: str | None = None) -> dict[str, DataFrame]:
    """Convert every account export under ``source_dir`` with one export
    dialect, or the exported files under ``exports_dir`` with the security map
    in ``map_file``; with ``out_dir`` write trades and cash flows as CSV with a
    header (cash flows summed per symbol and day when ``daily_sum``)."""
    from tickerforge.operators import ledger as lg
    from tickerforge.sources.exports import read_account_exports, read_security_map_file
    from tickerforge.sources.ledger import read_ledgers, read_symbol_map, symbol_map_rows
    from tickerforge.sources.writers import export_csv

    cfg = lg.DIALECTS[dialect]
    t = TableSet(spark, source_dir)
    lines = read_account_exports(spark, exports_dir) if exports_dir else t.ledger_lines
    security_map = read_security_map_file(spark, map_file) if map_file else t.security_map
    records, rejected = read_ledgers(
        lines, cfg["scan_lines"],
        header_first_suffix=".tsv" if cfg["tsv_header_first"] else None)
    trades, flows = lg.convert_ledgers(records, read_symbol_map(security_map),
                                       symbol_map_rows(security_map), dialect, tz)
    if daily_sum:
        flows = lg.daily_dividends(flows)
    out = {"trades": trades, "cashflows": flows, "rejected_files": rejected}
    if out_dir:
        export_csv(trades.drop("file_name", "line_no"), f"{out_dir}/trades")
        export_csv(flows.drop("file_name", "line_no"), f"{out_dir}/cashflows")
    return out


# --------------------------------------------------------------------------
# Query entry points: (spark, data_dir) -> the job's main table
# --------------------------------------------------------------------------


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The security master after a first load."""
    return initial_load_job(spark, data_dir)["symbols"]


def daily_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The security master after one daily run."""
    return daily_maintenance_job(spark, data_dir)["symbols"]


def master_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every ticker of the master tables was before a cleanup and is after it."""
    return master_cleanup_job(spark, data_dir)["cleanup_report"]


def fundamentals_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the recurring fundamentals load went for each target."""
    return fundamentals_maintenance_job(spark, data_dir)["load_report"]


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars after reloading every landed ticker's bars for the whole
    landed span (2015-01-01 to 2025-01-01)."""
    t = TableSet(spark, data_dir)
    cohort = t.bar_batches.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    return price_backfill_job(spark, data_dir, cohort, "2015-01-01", "2025-01-01")["ohlcv"]


def price_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars after consuming the landed bar table as a file stream."""
    # A pattern, as a stream takes a single file under its plain name for a folder.
    return price_stream_job(spark, data_dir, f"{data_dir}/{{bar_batches.parquet}}")["ohlcv"]
