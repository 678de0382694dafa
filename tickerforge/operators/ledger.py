"""Ledger conversion: brokerage export records -> trade-journal rows and
dividend cash flows.

Cash dividends in the current export format sit on a detail line after a
``Div`` line, and the walk that pairs them is sequential: a visited ``Div``
swallows the next record, so within a run of consecutive mapped ``Div``
records only the 1st, 3rd, 5th ... are visited.  Equivalently, a record is
visited exactly when the number of mapped ``Div`` records immediately
before it is even.

That count is computed without putting a whole file into one task: records
are cut into fixed-size blocks of line numbers, windows run per
``(file, block)``, and a small per-block summary table carries the run
length and the next block's first line across block borders (a segmented
scan).  One export holding a large share of all lines is therefore spread
over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import computed_once, lenient_number, strip_ws
from tickerforge.functions.timefmt import parse_mdy, with_zoned_day, with_zoned_iso
from tickerforge.sources.ledger import BLOCK_LINES, field_value

REINVEST_ACTIONS = ("ReinvDiv", "ReinvLg", "ReinvSh")
BUY_ACTIONS = ("Bought", *REINVEST_ACTIONS)
SELL_ACTIONS = ("Sold",)
TRADE_ACTIONS = (*BUY_ACTIONS, *SELL_ACTIONS)
# Detail-line columns searched, in order, for a cash dividend amount.
DETAIL_AMOUNT_COLUMNS = ("Cash", "DivInc", "_DivInc", "Dividend Income", "Amount", "Net",
                         "Net Amount")
# Cash-like holdings the older export dialects never map to a ticker.
SKIP_SECURITIES = ("Fidelity Govt Money Market", "-Cash-", "CASH", "CASH EQUIVALENT")
# Actions the older dialects treat as cash dividends or distributions.
CASH_DIV_ACTIONS = ("Div", "DivX", "Dividend", "CGLong", "CGShort", "LT Cap Gain",
                    "ST Cap Gain", "LT Cap Gn", "ST Cap Gn")
# Columns the older dialects search for an inline dividend amount, in order.
INLINE_AMOUNT_COLUMNS = (
    "Cash", "Amount", "Net", "Net Amount", "DivInc", "_DivInc", "Div Inc", "Dividend Income",
    "Dividend", "Income", "Cash+Invest", "Cash + Invest", "Cash Invest", "Cash & Invest",
)

TRADE_COLUMNS = ["file_name", "line_no", "date", "symbol", "side", "currency", "underlying",
                 "asset_type", "price", "quantity", "commission", "fees", "tags", "notes",
                 "spread_id"]
CASHFLOW_COLUMNS = ["file_name", "line_no", "date", "symbol", "type", "amount"]


def field(name: str, cells: str = "cells") -> Column:
    return field_value(name, cells)


def num(name: str) -> Column:
    return lenient_number(field(name))


def with_zoned_date(df: DataFrame, date_text: Column, time_text: Column, tz: str,
                    name: str = "date") -> DataFrame:
    """Add the zoned ISO timestamp of ``date_text`` at ``time_text``."""
    return with_zoned_iso(df, date_text, time_text, tz, name)


def map_exact(records: DataFrame, symbol_map: DataFrame, security: Column | None = None) -> DataFrame:
    """Attach ``symbol`` by exact security name (NULL when unmapped), read from the record unless given."""
    m = symbol_map.select(F.col("security").alias("_sec"), F.col("ticker").alias("symbol"))
    name = field("Security") if security is None else security
    return records.withColumn("_sec", name).join(m, "_sec", "left").drop("_sec")


def canon_name(c: str | Column) -> Column:
    """ASCII letters and digits kept, other runs become one space, trimmed,
    lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(c, "[^A-Za-z0-9]+", " ")))


def map_canonical(records: DataFrame, map_rows: DataFrame,
                  skip: tuple[str, ...] = SKIP_SECURITIES) -> DataFrame:
    """Older dialects: match on canonical names, skipping cash-like names.
    A name mapped on several lines gives one row per map line."""
    sec = field("Security")
    rec = records.filter(sec.isNotNull() & (sec != "") & ~sec.isin(*skip)).select(
        "file_name", "line_no", canon_name(sec).alias("_canon"))
    m = map_rows.select(F.col("line_no").alias("map_line_no"), "security", "ticker",
                        canon_name("security").alias("_canon"))
    return rec.join(m, "_canon").select("file_name", "line_no", "map_line_no", "security",
                                        "ticker")


def ledger_trades(records: DataFrame, symbol_map: DataFrame, tz: str = "America/New_York",
                  buy_time: str = "09:31:00", sell_time: str = "15:59:00", keep: tuple[str, ...] = ()) -> DataFrame:
    """Buys, reinvestments and sales with a mapped security as trade rows, with the record's columns ``keep``.

    ``keep`` may also name ``trade_date``, the day of ``date``.
    """
    # Each cell is looked up and read once a record, in steps: all in one took longer.
    rows = computed_once(records.withColumn("notes", field("Action")), "notes").filter(
        F.col("notes").isin(*TRADE_ACTIONS))
    for read in ({"price": num("Quote/Price"), "quantity": num("Shares")},
                 {"commission": num("Commission"), "fees": num("Fees")},
                 {"_security": field("Security"), "_day": field("Date")}, {"trade_date": parse_mdy("_day")}):
        rows = computed_once(rows.withColumns(read), *read)
    rows = rows.filter("price IS NOT NULL AND quantity IS NOT NULL")
    rows = map_exact(rows, symbol_map, F.col("_security")).filter("symbol IS NOT NULL")
    is_buy = F.col("notes").isin(*BUY_ACTIONS)
    rows = with_zoned_day(rows, F.col("trade_date"), F.when(is_buy, F.lit(buy_time)).otherwise(F.lit(sell_time)), tz)
    return rows.select(
        *keep, "file_name", "line_no", "date", "symbol",
        F.when(is_buy, F.lit("buy")).otherwise(F.lit("sell")).alias("side"),
        F.lit("USD").alias("currency"),
        F.col("symbol").alias("underlying"),
        F.lit("stock").alias("asset_type"),
        "price",
        "quantity",
        F.coalesce("commission", F.lit(0.0)).alias("commission"),
        F.coalesce("fees", F.lit(0.0)).alias("fees"),
        F.lit("").alias("tags"),
        "notes",
        F.lit("").alias("spread_id"),
    )


def _walk_positions(records: DataFrame, is_div: Column, block_lines: int,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``visited`` (even run of mapped Div records before the row),
    ``next_line`` (line number of the next record in the file) and
    ``next_<c>`` for every column ``c`` in ``carry`` (its value on the next
    record)."""
    rec = records.withColumn("_d", is_div).withColumn(
        "_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    wb = Window.partitionBy("file_name", "_block").orderBy("line_no")
    rec = rec.withColumn("_r", F.row_number().over(wb)).withColumn(
        "_next_in_block", F.lead("line_no").over(wb)).withColumn(
        "_last_nond", F.max(F.when(~F.col("_d"), F.col("_r"))).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)))
    for c in carry:
        rec = rec.withColumn(f"_next_{c}_in_block", F.lead(c).over(wb))
    blocks = rec.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("line_no").alias("_first_line"),
        F.max(F.when(~F.col("_d"), F.col("_r"))).alias("_tail_nond"),
        *[F.min_by(c, "line_no").alias(f"_first_{c}") for c in carry],
    )
    blocks = blocks.withColumn("_all_d", F.col("_tail_nond").isNull()).withColumn(
        "_trailing", F.col("_cnt") - F.coalesce("_tail_nond", F.lit(0)))
    wf = Window.partitionBy("file_name").orderBy("_block")
    before = wf.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_cum", F.sum("_cnt").over(wf.rowsBetween(
        Window.unboundedPreceding, 0)))
    anchor = F.last(F.when(~F.col("_all_d"), F.struct(
        F.col("_cum").alias("cum"), F.col("_trailing").alias("trailing"))),
        ignorenulls=True).over(before)
    prev_cum = F.coalesce(F.sum("_cnt").over(before), F.lit(0))
    blocks = blocks.select(
        "file_name", "_block",
        F.when(anchor.isNull(), prev_cum)
        .otherwise(prev_cum - anchor.getField("cum") + anchor.getField("trailing"))
        .alias("_carry"),
        F.lead("_first_line").over(wf).alias("_next_block_line"),
        *[F.lead(f"_first_{c}").over(wf).alias(f"_next_block_{c}") for c in carry],
    )
    rec = rec.join(blocks, ["file_name", "_block"])
    run = F.when(F.col("_last_nond").isNotNull(), F.col("_r") - 1 - F.col("_last_nond")) \
        .otherwise(F.col("_r") - 1 + F.col("_carry"))
    in_block = F.col("_next_in_block").isNotNull()
    return rec.select(
        *records.columns, F.col("_d").alias("is_div"),
        (run % 2 == 0).alias("visited"),
        F.coalesce("_next_in_block", "_next_block_line").alias("next_line"),
        *[F.when(in_block, F.col(f"_next_{c}_in_block")).otherwise(F.col(f"_next_block_{c}"))
          .alias(f"next_{c}") for c in carry],
    )


def ledger_cashflows(records: DataFrame, symbol_map: DataFrame, tz: str = "America/New_York",
                     skip_unpaired: bool = True, block_lines: int = BLOCK_LINES,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Reinvested dividends and paired cash dividends, in file order, with the record's columns ``keep``."""
    action = field("Action")

    def blank(k: str) -> Column:
        return F.coalesce(field(k), F.lit("")) == ""

    # Each record's own values, computed before the walk so that only a few
    # scalars travel through its shuffle: the reinvestment amount, and - for
    # use by a Div on the previous record - whether the record is a detail
    # line (blank Date and Action) and its first positive amount.
    candidates = F.transform(F.array(*[field(c) for c in DETAIL_AMOUNT_COLUMNS]), lenient_number)
    mapped = map_exact(records, symbol_map).select(
        *keep, "file_name", "line_no", "symbol",
        (action == "Div").alias("_is_div_action"),
        action.isin(*REINVEST_ACTIONS).alias("_is_reinv_action"),
        field("Date").alias("_date"),
        F.coalesce(num("Amount Invested"), num("Quote/Price") * num("Shares"))
        .alias("_reinv_amount"),
        F.when(blank("Date") & blank("Action"),
               F.get(F.filter(candidates, lambda v: v > 0), F.lit(0))).alias("detail_amount"),
    )
    is_div = F.col("_is_div_action") & F.col("symbol").isNotNull()
    walked = _walk_positions(mapped, is_div, block_lines, carry=("detail_amount",))
    if not skip_unpaired:
        # Every Div reads the record after it; none swallows it.
        walked = walked.withColumn("visited", F.lit(True))
    is_reinv = F.col("_is_reinv_action") & F.col("symbol").isNotNull()
    reinv_amount = F.col("_reinv_amount")
    flows = walked.filter(F.col("visited") & (F.col("is_div") | is_reinv)).select(
        *keep, "file_name", "line_no", "_date", "symbol", F.lit("dividend").alias("type"),
        F.when(F.col("is_div"), F.col("next_detail_amount")).otherwise(
            F.when(reinv_amount > 0, reinv_amount)).alias("amount"),
        F.when(F.col("is_div"), F.lit("12:00:00")).otherwise(F.lit("09:31:00")).alias("_time"),
    ).filter(F.col("amount").isNotNull())
    flows = with_zoned_date(flows, F.col("_date"), F.col("_time"), tz)
    return flows.select(*keep, *CASHFLOW_COLUMNS)


def _canon_key(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isalnum())


def inline_cash_dividends(records: DataFrame, symbol_map: DataFrame,
                          tz: str = "America/New_York",
                          actions: tuple[str, ...] | None = None,
                          candidates: tuple[str, ...] = INLINE_AMOUNT_COLUMNS,
                          per_file: bool = True,
                          map_rows: DataFrame | None = None) -> DataFrame:
    """Older dialects: the dividend amount is on the dividend row itself.

    Candidate rows are those with a cash-dividend action or any non-trade
    action (``actions=None``), or exactly ``actions``; cash-like securities
    are skipped.  With ``per_file`` the amount column is the first candidate
    column holding any number among the file's candidate rows, else price x
    shares; otherwise it is the first candidate column that the file has at all.
    Columns match on lower-case alphanumeric header names; positive amounts
    only; unmapped securities get an empty symbol.  With ``map_rows``
    securities are mapped on canonical names instead, and rows without a
    match are no candidates.  Rows without a date (details and totals) are no
    dividends.
    """
    action = field("Action")
    trade_like = action.isin(*BUY_ACTIONS, *SELL_ACTIONS)
    if actions is None:
        chosen = action.isin(*CASH_DIV_ACTIONS) | ~F.coalesce(trade_like, F.lit(False))
    else:
        chosen = action.isin(*actions)
    cand = records.filter(
        chosen & ~F.coalesce(field("Security").isin(*SKIP_SECURITIES), F.lit(False)))
    if map_rows is None:
        cand = map_exact(cand, symbol_map)
    else:
        cand = _map_symbols(cand.filter(~F.coalesce(action.isin(*REINVEST_ACTIONS), F.lit(False))),
                            symbol_map, map_rows, "normalised")
    # The first column of a canonical name wins.
    canon = F.transform("names", lambda k: F.lower(F.regexp_replace(k, "[^A-Za-z0-9]", "")))
    keys = []
    for c in candidates:
        if _canon_key(c) not in keys:
            keys.append(_canon_key(c))

    def by_canon(k: str) -> Column:
        pos = F.array_position(F.col("_canon"), F.lit(k))
        return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))

    cand = computed_once(cand.withColumn("_canon", canon), "_canon")
    values = F.transform(F.array(*[by_canon(k) for k in keys]), lenient_number)
    cand = computed_once(cand.withColumn("_vals", values), "_vals")
    # Only what a dividend needs moves to its file's choice of column.
    paid = with_zoned_date(cand.filter(~action.isin(*REINVEST_ACTIONS)), field("Date"), F.lit("12:00:00"), tz).filter(
        F.coalesce("date", F.lit("")) != "")
    fallback = num("Quote/Price") * num("Shares")
    if per_file:
        per_file_pick = cand.groupBy("file_name").agg(*[
            F.count_if(F.col("_vals")[i].isNotNull()).alias(f"_n{i}") for i in range(len(keys))])
        per_file_pick = per_file_pick.select("file_name", F.coalesce(*[
            F.when(F.col(f"_n{i}") > 0, F.lit(i)) for i in range(len(keys))]).alias("_pick"))
        rows = paid.select("file_name", "line_no", "date", "symbol", "_vals", fallback.alias("_fallback")).join(
            per_file_pick, "file_name")
        amount = F.when(F.col("_pick").isNotNull(), F.get(F.col("_vals"), F.col("_pick"))) \
            .otherwise(F.col("_fallback"))
    else:
        rows = paid
        held = [F.when(F.array_contains("_canon", k), F.lit(i)) for i, k in enumerate(keys)]
        pick = F.coalesce(*held)
        amount = F.when(pick.isNotNull(), F.get(F.col("_vals"), pick)).otherwise(fallback)
    return rows.withColumn("amount", amount).filter(F.col("amount") > 0).select(
        "file_name", "line_no", "date",
        F.coalesce("symbol", F.lit("")).alias("symbol"), F.lit("dividend").alias("type"),
        "amount")


def daily_dividends(cashflows: DataFrame) -> DataFrame:
    """Cash flows summed per upper-cased symbol and local day."""
    return cashflows.groupBy(
        F.substring("date", 1, 10).alias("day"), F.upper("symbol").alias("symbol")
    ).agg(F.sum("amount").alias("amount")).select(
        "day", "symbol", F.lit("dividend").alias("type"), "amount")


# --------------------------------------------------------------------------
# Export dialects
# --------------------------------------------------------------------------

# The export dialects a converter has had to read, oldest first: how many
# lines are searched for the header (0: a ``.tsv`` file starts with it), how
# securities map to tickers, whether reinvested amounts must be positive, how
# cash dividends are found, and whether the invested amount counts only in files
# that fill it in.
DIALECTS = {
    1: {"scan_lines": 300, "tsv_header_first": False, "mapping": "left",
        "blank_underlying": True, "positive_reinvest": False, "cash": None,
        "filled_amounts": False},
    2: {"scan_lines": 400, "tsv_header_first": True, "mapping": "left",
        "blank_underlying": False, "positive_reinvest": False, "cash": None,
        "filled_amounts": False},
    3: {"scan_lines": 1000, "tsv_header_first": True, "mapping": "left",
        "blank_underlying": False, "positive_reinvest": True, "cash": "named_first_column",
        "filled_amounts": False},
    4: {"scan_lines": 1000, "tsv_header_first": True, "mapping": "left",
        "blank_underlying": False, "positive_reinvest": True, "cash": "named_per_file",
        "filled_amounts": False},
    5: {"scan_lines": 4000, "tsv_header_first": False, "mapping": "left",
        "blank_underlying": False, "positive_reinvest": True, "cash": "any_per_file",
        "filled_amounts": True},
    6: {"scan_lines": 4000, "tsv_header_first": False, "mapping": "normalised",
        "blank_underlying": False, "positive_reinvest": True, "cash": "any_dividend_first",
        "filled_amounts": True},
    7: {"scan_lines": 5000, "tsv_header_first": False, "mapping": "exact",
        "blank_underlying": False, "positive_reinvest": True, "cash": "paired"},
}
# The five cash-dividend actions the middle dialects recognise.
NAMED_DIVIDEND_ACTIONS = ("Div", "DivX", "Dividend", "CGLong", "CGShort")
# Candidate order when dividend columns outrank the generic cash column.
DIVIDEND_FIRST_COLUMNS = (
    "DivInc", "_DivInc", "Div Inc", "Dividend Income", "Dividend", "Income", "Cash",
    "Amount", "Net", "Net Amount", "Cash+Invest", "Cash + Invest", "Cash Invest",
    "Cash & Invest", "Amount Invested",
)


def _map_symbols(records: DataFrame, symbol_map: DataFrame, map_rows: DataFrame | None,
                 mode: str) -> DataFrame:
    """Attach ``symbol``: exact (inner), left (``''`` for misses, cash-like
    names skipped) or normalised canonical names (inner, cash-like names skipped, one row per
    distinct ticker)."""
    if mode == "exact":
        return map_exact(records, symbol_map).filter(F.col("symbol").isNotNull())
    if mode == "left":
        cash_like = F.coalesce(field("Security").isin(*SKIP_SECURITIES), F.lit(False))
        return map_exact(records.filter(~cash_like), symbol_map).withColumn(
            "symbol", F.coalesce("symbol", F.lit("")))
    if mode == "normalised":
        pairs = map_canonical(records, map_rows).select(
            "file_name", "line_no", F.col("ticker").alias("symbol")).distinct()
        return records.join(pairs, ["file_name", "line_no"])
    raise ValueError(f"unknown mapping mode {mode!r}")


def _with_reinvested_amount(reinvested: DataFrame, filled: bool) -> DataFrame:
    """Add ``amount``: the invested amount where the file has that column or,
    if ``filled``, a number in it on any of these rows; else price x shares."""
    column = field("Amount Invested")
    used = num("Amount Invested").isNotNull() if filled else column.isNotNull()
    files = reinvested.groupBy("file_name").agg(F.bool_or(used).alias("_used"))
    return reinvested.join(files, "file_name").withColumn(
        "amount", F.when(F.col("_used"), num("Amount Invested")).otherwise(num("Quote/Price") * num("Shares")))


def convert_ledgers(records: DataFrame, symbol_map: DataFrame, map_rows: DataFrame | None = None,
                    dialect: int = 7, tz: str = "America/New_York"
                    ) -> tuple[DataFrame, DataFrame]:
    """``(trades, cashflows)`` for records read with the dialect's header
    settings (see ``DIALECTS``)."""
    cfg = DIALECTS[dialect]
    action = field("Action")
    mapped = _map_symbols(records.filter(action.isin(*BUY_ACTIONS, *SELL_ACTIONS)),
                          symbol_map, map_rows, cfg["mapping"])
    is_buy = action.isin(*BUY_ACTIONS)
    rows = with_zoned_date(mapped, field("Date"),
                           F.when(is_buy, F.lit("09:31:00")).otherwise(F.lit("15:59:00")), tz)
    trades = rows.select(
        "file_name", "line_no", "date", "symbol",
        F.when(is_buy, F.lit("buy")).otherwise(F.lit("sell")).alias("side"),
        F.lit("USD").alias("currency"),
        (F.lit("") if cfg["blank_underlying"] else F.col("symbol")).alias("underlying"),
        F.lit("stock").alias("asset_type"),
        num("Quote/Price").alias("price"), num("Shares").alias("quantity"),
        F.coalesce(num("Commission"), F.lit(0.0)).alias("commission"),
        F.coalesce(num("Fees"), F.lit(0.0)).alias("fees"),
        F.lit("").alias("tags"), action.alias("notes"), F.lit("").alias("spread_id"),
    ).filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())

    cash = cfg["cash"]
    if cash == "paired":
        return trades, ledger_cashflows(records, symbol_map, tz)
    reinv = _map_symbols(records.filter(action.isin(*REINVEST_ACTIONS)), symbol_map, map_rows,
                         cfg["mapping"])
    reinv = _with_reinvested_amount(reinv, cfg["filled_amounts"]).filter(F.col("amount").isNotNull())
    if cfg["positive_reinvest"]:
        reinv = reinv.filter(F.col("amount") > 0)
    reinv = with_zoned_date(reinv, field("Date"), F.lit("09:31:00"), tz).select(
        "file_name", "line_no", "date", "symbol", F.lit("dividend").alias("type"), "amount")
    if cash is None:
        return trades, reinv
    if cash == "named_first_column":
        divs = inline_cash_dividends(records, symbol_map, tz, NAMED_DIVIDEND_ACTIONS,
                                     ("Cash", "Amount", "Net", "Net Amount"), per_file=False)
    elif cash == "named_per_file":
        divs = inline_cash_dividends(records, symbol_map, tz, NAMED_DIVIDEND_ACTIONS)
    elif cash == "any_per_file":
        divs = inline_cash_dividends(records, symbol_map, tz)
    else:
        divs = inline_cash_dividends(records, symbol_map, tz, candidates=DIVIDEND_FIRST_COLUMNS,
                                     map_rows=map_rows)
    return trades, reinv.unionByName(divs)
