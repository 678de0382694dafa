"""Order preparation: plans and positions -> validated order tickets, and
one audit text line per ticket.  Nothing is sent to a broker; a ticket is a
row, and invalid requests come back as rejects with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.functions.core import is_blank, nan_to_null
from tickerforge.operators.keyed import latest_by

ROUTING = "SMART"
CURRENCY = "USD"
TIME_IN_FORCE = "GTC"
TICKET_KEY = ["workbook", "sheet", "col_no", "kind"]
TICKET_COLUMNS = ["workbook", "sheet", "col_no", "kind", "ticker", "side", "quantity",
                  "order_type", "limit_price", "stop_price", "trail_percent"]
# Order type -> order class name used in the audit log.
ORDER_CLASSES = {"MKT": "marketEqOrder", "LMT": "limitEqOrder", "STP": "stopEqOrder",
                 "TRAIL": "trailStopEqOrder"}
SIDES = {"B": "BUY", "S": "SELL"}
# What a request says of an order, and what a later request may change.
REQUEST_FIELDS = ["ticker", "side", "order_type", "quantity", "limit_price", "stop_price", "trail_percent",
                  "trail_amount"]
CHANGEABLE = [c for c in REQUEST_FIELDS if c not in ("ticker", "order_type")]


def whole_shares(c: str | Column) -> Column:
    """Shares truncated toward zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull() & ~F.isnan(c), c.cast("long"))


def prepare_orders(plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tickets, rejects)`` from order-plan records.

    Each plan with at least one whole share gives a BUY entry (LMT at the
    limit when one is given, else MKT) and, when a trail percent or stop
    price above 0 is given, a SELL protective stop (TRAIL wins over STP).
    """
    q = whole_shares("shares")
    p = F.coalesce(F.col("trail_percent"), F.lit(0.0))
    s = F.coalesce(F.col("stop_price"), F.lit(0.0))
    base = plans.withColumn("quantity", q)
    ok = base.filter(F.col("quantity") >= 1)
    rejects = base.filter(~F.coalesce(F.col("quantity") >= 1, F.lit(False))).select(
        "workbook", "sheet", "col_no", "ticker",
        F.when(F.col("quantity").isNull(), F.lit("no_quantity"))
        .otherwise(F.lit("quantity_below_one")).alias("reason"))
    entry = ok.select(
        "workbook", "sheet", "col_no", F.lit("entry").alias("kind"), "ticker",
        F.lit("BUY").alias("side"), "quantity",
        F.when(F.col("limit_price").isNotNull(), F.lit("LMT")).otherwise(F.lit("MKT"))
        .alias("order_type"),
        F.col("limit_price"),
        F.lit(None).cast("double").alias("stop_price"),
        F.lit(None).cast("double").alias("trail_percent"),
    )
    bad_stop = (p < 0) | (s < 0)
    stop_type = F.when(bad_stop, F.lit(None)).when(p > 0, F.lit("TRAIL")).when(s > 0, F.lit("STP"))
    stops = ok.withColumn("order_type", stop_type)
    stop_rejects = stops.filter(bad_stop).select(
        "workbook", "sheet", "col_no", "ticker", F.lit("negative_stop").alias("reason"))
    stop = stops.filter(F.col("order_type").isNotNull()).select(
        "workbook", "sheet", "col_no", F.lit("stop").alias("kind"), "ticker",
        F.lit("SELL").alias("side"), "quantity", "order_type",
        F.lit(None).cast("double").alias("limit_price"),
        F.when(s > 0, s).alias("stop_price"),
        F.when(p > 0, p).alias("trail_percent"),
    )
    return entry.unionByName(stop), rejects.unionByName(stop_rejects)


def with_ticket_defaults(tickets: DataFrame) -> DataFrame:
    """Routing, currency and time in force; market orders carry no TIF."""
    return tickets.withColumns({
        "routing": F.lit(ROUTING),
        "currency": F.lit(CURRENCY),
        "time_in_force": F.when(F.col("order_type") != "MKT", F.lit(TIME_IN_FORCE)),
    })


def flatten_positions(positions: DataFrame) -> DataFrame:
    """Contract fields flattened; average cost to cents with exact halves
    going to the even cent (on the binary value, as ``rint`` does)."""
    return positions.select(
        "account",
        F.col("contract.symbol").alias("symbol"),
        F.col("contract.exchange").alias("exchange"),
        F.col("contract.conId").alias("con_id"),
        "position",
        (F.rint(F.col("avgCost") * 100) / 100).alias("avg_cost"),
    )


def exit_orders(positions: DataFrame, overrides: DataFrame | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """``(orders, rejects)``: a market sell closing each long position of at
    least one whole share; short and empty positions are rejected.
    ``overrides(account, con_id, quantity)`` may replace the quantity."""
    rows = positions.distinct().select(
        "account", F.col("contract.conId").alias("con_id"),
        F.col("contract.symbol").alias("ticker"), "position",
        whole_shares("position").alias("quantity"))
    if overrides is not None:
        o = overrides.select("account", "con_id", F.col("quantity").alias("_q"))
        rows = rows.join(o, ["account", "con_id"], "left").withColumn(
            "quantity", F.coalesce("_q", "quantity")).drop("_q")
    good = (F.col("position") > 0) & (F.col("quantity") >= 1)
    good = F.coalesce(good, F.lit(False))
    orders = rows.filter(good).select(
        "account", "con_id", "ticker", F.lit("SELL").alias("side"),
        F.lit("MKT").alias("order_type"), F.col("quantity").cast("long").alias("quantity"))
    rejects = rows.filter(~good).select(
        "account", "con_id", "ticker",
        F.when(F.col("position") < 0, F.lit("short")).otherwise(F.lit("empty")).alias("reason"))
    return orders, rejects


def number_text(c: str | Column) -> Column:
    """A double as its shortest round-trip decimal text, whole values with
    ``.0``, never with an exponent."""
    c = F.col(c) if isinstance(c, str) else c
    whole = (c == F.floor(c)) & (F.abs(c) < 1e15)
    return F.when(whole, F.concat(c.cast("decimal(38,0)").cast("string"), F.lit(".0"))) \
        .when(c.cast("string").contains("E"), F.regexp_replace(
            c.cast("string").cast("decimal(38,18)").cast("string"), "0+$", "")) \
        .otherwise(c.cast("string"))


def audit_lines(tickets: DataFrame, run_ts: dt.datetime = dt.datetime(2025, 1, 2, 9, 30),
                client_id: int | None = None) -> DataFrame:
    """One order-log line per ticket."""
    cls = F.element_at(F.create_map(*[F.lit(x) for kv in ORDER_CLASSES.items() for x in kv]),
                       F.col("order_type"))
    price = (F.when(F.col("order_type") == "LMT", F.col("limit_price"))
             .when(F.col("order_type").isin("STP", "TRAIL"), F.col("stop_price")))
    priced = F.when(price.isNotNull(), F.concat(F.lit(" @ "), number_text(price))) \
        .otherwise(F.lit(""))
    stopish = F.col("order_type").isin("STP", "TRAIL")
    pct = F.when(stopish & F.col("trail_percent").isNotNull(),
                 number_text("trail_percent")).otherwise(F.lit("None"))
    stp = F.when(stopish & F.col("stop_price").isNotNull(),
                 number_text("stop_price")).otherwise(F.lit("None"))
    client = F.lit(str(client_id) if client_id is not None else "?")
    line = F.concat(
        F.lit(f"[{run_ts:%Y-%m-%d %H:%M:%S}] ClientID="), client, F.lit(" | "),
        F.col("side"), F.lit(" "), F.col("quantity").cast("string"), F.lit(" "),
        F.col("ticker"), F.lit(" Type="), cls, priced,
        F.lit(" | Trail%="), pct, F.lit(" TrailStop="), stp)
    return tickets.select(*TICKET_KEY, line.alias("line"))


def _ticket_reason() -> Column:
    """Why a ticket cannot be sent, NULL for a valid one."""
    kind = F.col("order_type")

    def above_zero(c: str) -> Column:
        return F.coalesce(F.col(c) > 0, F.lit(False))

    def below_zero(c: str) -> Column:
        return F.coalesce(F.col(c) < 0, F.lit(False))

    return (
        F.when(is_blank("ticker"), F.lit("no_ticker"))
        .when(F.col("side").isNull(), F.lit("invalid_side"))
        .when(~above_zero("quantity"), F.lit("bad_quantity"))
        .when(~F.coalesce(kind.isin(*ORDER_CLASSES), F.lit(False)), F.lit("unknown_order_type"))
        .when((kind == "LMT") & ~above_zero("limit_price"), F.lit("missing_limit"))
        .when((kind == "STP") & ~above_zero("stop_price"), F.lit("missing_stop"))
        .when((kind == "TRAIL") & (below_zero("stop_price") | below_zero("trail_percent")
                                   | ~(above_zero("stop_price") | above_zero("trail_percent"))),
              F.lit("invalid_trail"))
    )


def _own_fields(requests: DataFrame) -> DataFrame:
    """Requests with NaN read as NULL, sides spelled out, and only the numbers their order type has."""
    kind = F.col("order_type")
    types = {"limit_price": ["LMT"], "stop_price": ["STP", "TRAIL"], "trail_percent": ["TRAIL"],
             "trail_amount": ["TRAIL"]}
    sides = F.create_map(*[F.lit(x) for pair in SIDES.items() for x in pair])
    return requests.withColumns({
        "side": F.element_at(sides, F.col("side")),
        **{c: F.when(kind.isin(*kinds), nan_to_null(c)) for c, kinds in types.items()}})


def order_tickets(requests: DataFrame) -> DataFrame:
    """One ticket per order from the request that first sent it, with ``reason`` where it is invalid.

    ``requests``: seq, order_id, action (``new``; changes are ignored here),
    ticker, side (``B``/``S``), order_type, quantity, the prices, time_force
    and currency.  Tickets default to USD and GTC; market orders carry no
    time in force.
    """
    new = latest_by(requests.filter(F.col("action") == "new"), "order_id", F.col("seq"), keep="first",
                    columns=requests.columns)
    return _own_fields(new).select(
        "order_id", "seq", *REQUEST_FIELDS,
        F.when(F.col("order_type").eqNullSafe("MKT"), F.lit(None))
        .otherwise(F.coalesce("time_force", F.lit(TIME_IN_FORCE))).alias("time_in_force"),
        F.coalesce("currency", F.lit(CURRENCY)).alias("currency"),
        _ticket_reason().alias("reason"))


def amend_orders(requests: DataFrame) -> DataFrame:
    """Valid tickets after the later ``replace`` and ``cancel`` requests for them.

    A cancel is final whatever follows it.  Otherwise each field takes the
    newest non-NULL value sent for it; fields that the order's type lacks are
    ignored, and a trail percent and a trail amount clear each other (a
    request with both sets the amount).  A change that would leave an invalid
    ticket is refused as a whole: the ticket stays as it was and ``reason``
    says why.  Changes to unknown or invalid orders have no effect.

    ``state`` is ``kept``, ``replaced``, ``refused`` or ``cancelled``.
    """
    tickets = order_tickets(requests).filter(F.col("reason").isNull()).drop("reason")
    changes = requests.filter(F.col("action").isin("replace", "cancel")).select(
        "order_id", F.col("seq").alias("change_seq"), "action",
        *[F.col(c).alias(f"new_{c}") for c in CHANGEABLE])
    later = tickets.select("order_id", "seq", "order_type").join(changes, "order_id").filter(
        F.col("change_seq") > F.col("seq"))
    asked = _own_fields(later.select("order_id", "change_seq", "action", "order_type", *[
        F.col(f"new_{c}").alias(c) for c in CHANGEABLE]))

    def newest(field: str) -> Column:
        return F.max_by(field, F.when(F.col(field).isNotNull(), F.col("change_seq"))).alias(f"new_{field}")

    amount_set = F.max(F.when(F.col("trail_amount").isNotNull(), F.col("change_seq")))
    percent_set = F.max(F.when(F.col("trail_percent").isNotNull() & F.col("trail_amount").isNull(),
                               F.col("change_seq")))
    summary = asked.groupBy("order_id").agg(
        F.bool_or(F.col("action") == "cancel").alias("cancelled"), *[newest(c) for c in CHANGEABLE],
        (F.coalesce(amount_set, F.lit(-1)) > F.coalesce(percent_set, F.lit(-1))).alias("amount_wins"),
        (F.coalesce(percent_set, F.lit(-1)) > F.coalesce(amount_set, F.lit(-1))).alias("percent_wins"))
    both = tickets.join(summary, "order_id", "left")
    merged = {c: F.coalesce(f"new_{c}", c) for c in CHANGEABLE}
    merged["trail_percent"] = F.when(~F.coalesce("amount_wins", F.lit(False)), merged["trail_percent"])
    merged["trail_amount"] = F.when(~F.coalesce("percent_wins", F.lit(False)), merged["trail_amount"])
    before = F.struct(*[F.col(c) for c in REQUEST_FIELDS]).alias("before")
    after = both.select("order_id", "time_in_force", "currency", "cancelled", before, "ticker", "order_type",
                        *[merged[c].alias(c) for c in CHANGEABLE])
    judged = after.withColumn("reason", F.when(~F.coalesce("cancelled", F.lit(False)), _ticket_reason()))
    stays = F.col("reason").isNotNull() | F.coalesce("cancelled", F.lit(False))
    state = (F.when(F.col("cancelled"), F.lit("cancelled")).when(F.col("reason").isNotNull(), F.lit("refused"))
             .when(F.struct(*REQUEST_FIELDS).eqNullSafe(F.col("before")), F.lit("kept"))
             .otherwise(F.lit("replaced")))
    return judged.select(
        "order_id", state.alias("state"),
        *[F.when(stays, F.col(f"before.{c}")).otherwise(F.col(c)).alias(c) for c in REQUEST_FIELDS],
        "time_in_force", "currency", "reason")
