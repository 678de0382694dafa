"""Order jobs over order-plan spreadsheets, order requests and broker positions.
Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.operators import orders as od
from tickerforge.operators.portfolio import value_holdings
from tickerforge.operators.sizing import atr_orders
from tickerforge.sources.sheets import read_order_plans, read_watchlists
from tickerforge.sources.tables import TableSet


def order_plan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_plans(TableSet(spark, data_dir).sheet_cells)


def order_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets, _ = od.prepare_orders(order_plan_records(spark, data_dir))
    return tickets


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = od.prepare_orders(order_plan_records(spark, data_dir))
    return rejects


def order_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.audit_lines(order_preparation(spark, data_dir))


def position_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.flatten_positions(TableSet(spark, data_dir).positions)


def exit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, _ = od.exit_orders(TableSet(spark, data_dir).positions)
    return orders


def order_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ticket for every order sent, marked valid or not."""
    tickets = od.order_tickets(TableSet(spark, data_dir).order_requests)
    return tickets.select(
        "order_id", *od.REQUEST_FIELDS, "time_in_force", "currency", F.col("reason").isNull().alias("valid")
    )


def order_ticket_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that cannot be sent, with the reason."""
    tickets = od.order_tickets(TableSet(spark, data_dir).order_requests)
    return tickets.filter(F.col("reason").isNotNull()).select("order_id", "ticker", "reason")


def order_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tickets after later changes and cancellations."""
    return od.amend_orders(TableSet(spark, data_dir).order_requests)


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's holdings at the newest usable close."""
    t = TableSet(spark, data_dir)
    return value_holdings(t.positions, t.ohlcv, t.stocks)


def atr_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A buy order with a protective stop for every watchlist ticker, sized by its average true range."""
    t = TableSet(spark, data_dir)
    return atr_orders(read_watchlists(t.sheet_cells), t.ohlcv)[0]


def atr_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist tickers that get no such order, with the reason."""
    t = TableSet(spark, data_dir)
    return atr_orders(read_watchlists(t.sheet_cells), t.ohlcv)[1]
