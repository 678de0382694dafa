"""Keyed table maintenance: upsert, insert-if-absent and ordered dedupe.

Stored tables are plain Parquet, so a keyed write is expressed as the next
state of the table: ``old`` anti-joined with ``new`` on the key, plus ``new``.
Both sides are hash-partitioned on the key, so the work spreads over the
cluster whatever the table size.

Ordered dedupe ("the row with the largest seq wins") is written as a grouped
``max_by`` over a struct rather than a ``row_number`` window: the aggregate is
computed partially on the map side, so a key repeated millions of times is
collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert(old: DataFrame, new: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; others stay.

    NULL key parts match each other, so a replay repeats no row.
    """
    k = _keys(key)
    coming = new.select(*[F.col(c).alias(f"_new_{c}") for c in k])
    same = [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in k]
    kept = old.join(coming, on=same, how="left_anti")
    return kept.unionByName(new.select(*old.columns))


def insert_if_absent(
    old: DataFrame, new: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Add rows of ``new`` whose key ``old`` lacks; stored rows win."""
    k = _keys(key)
    added = new.join(old.select(*k), on=k, how="left_anti")
    return old.unionByName(added.select(*old.columns))


def latest_by(
    df: DataFrame,
    key: str | Sequence[str],
    order: Column | Sequence[Column | str],
    columns: Sequence[str] | None = None,
    keep: str = "last",
) -> DataFrame:
    """One row per key: the one with the largest (``keep='last'``) or smallest
    (``keep='first'``) ordering value, computed as a partial aggregate.

    Rows whose ordering value is NULL are never chosen.
    """
    k = _keys(key)
    cols = [c for c in (columns or df.columns) if c not in k]
    if isinstance(order, (list, tuple)):
        order_col = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    else:
        order_col = order
    pick = F.max_by if keep == "last" else F.min_by
    payload = F.struct(*[F.col(c) for c in cols]) if cols else F.lit(True)
    out = df.groupBy(*k).agg(pick(payload, order_col).alias("_row"))
    return out.select(*k, *[F.col(f"_row.{c}").alias(c) for c in cols])


def duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    k = _keys(key)
    return df.groupBy(*k).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
