"""Ledger parsing and trade conversion against a plain-Python model that
reads each export line by line, the way a single-file converter would."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

import pytest

from tickerforge.operators import ledger as lg

REQUIRED = ("Date", "Action", "Security", "Quote/Price", "Shares", "Commission")


def _num(x):
    if x is None:
        return None
    t = x.strip().replace(",", "")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def _iso(mdy, hms):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", mdy or "")
    if not m:
        return None
    try:
        d = dt.date(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None
    h, mi, s = (int(p) for p in hms.split(":"))
    return dt.datetime(d.year, d.month, d.day, h, mi, s,
                       tzinfo=ZoneInfo("America/New_York")).isoformat()


def _model(lines_by_file, mapping):
    records, rejected, trades = {}, {}, []
    for fname, lines in lines_by_file.items():
        header = next((i for i, (no, text) in enumerate(lines)
                       if no <= 5000 and "Date" in text and "Action" in text
                       and "Security" in text), None)
        if header is None:
            rejected[fname] = "no_header"
            continue
        names = [n.replace("\xa0", " ").strip() for n in lines[header][1].split("\t")]
        missing = [r for r in REQUIRED if r not in names]
        if missing:
            rejected[fname] = f"missing_column:{missing[0]}"
            continue
        for no, text in lines[header + 1:]:
            if text.strip(" ") == "":
                continue
            cells = text.split("\t")
            rec = {}
            for i, n in enumerate(names):
                if n and n not in rec:
                    v = cells[i] if i < len(cells) else ""
                    rec[n] = v.strip() if n in ("Date", "Action", "Security") else v
            records[(fname, no)] = rec
            act = rec["Action"]
            if act in lg.BUY_ACTIONS + lg.SELL_ACTIONS and rec["Security"] in mapping:
                price, qty = _num(rec.get("Quote/Price")), _num(rec.get("Shares"))
                if price is None or qty is None:
                    continue
                buy = act in lg.BUY_ACTIONS
                trades.append((fname, no, _iso(rec["Date"], "09:31:00" if buy else "15:59:00"),
                               mapping[rec["Security"]], "buy" if buy else "sell", price, qty,
                               _num(rec.get("Commission")) or 0.0, _num(rec.get("Fees")) or 0.0,
                               act))
    return records, rejected, trades


def _canon(x):
    return re.sub(r"[^A-Za-z0-9]+", " ", x).strip().lower()


def test_audit_lines_match_python_formatting(spark, data_root):
    from tickerforge.plans import orders as plans
    data_dir = f"{data_root}/sf0.01"
    tickets = plans.order_preparation(spark, data_dir).collect()
    classes = {"MKT": "marketEqOrder", "LMT": "limitEqOrder", "STP": "stopEqOrder",
               "TRAIL": "trailStopEqOrder"}
    expected = {}
    for r in tickets:
        price = {"LMT": r.limit_price, "STP": r.stop_price, "TRAIL": r.stop_price}.get(r.order_type)
        stopish = r.order_type in ("STP", "TRAIL")
        line = (f"[2025-01-02 09:30:00] ClientID=? | {r.side} {r.quantity} {r.ticker} "
                f"Type={classes[r.order_type]}")
        if price is not None:
            line += f" @ {price!r}"
        line += (f" | Trail%={r.trail_percent if stopish else None} "
                 f"TrailStop={r.stop_price if stopish else None}")
        expected[(r.workbook, r.sheet, r.col_no, r.kind)] = line
    got = {(r.workbook, r.sheet, r.col_no, r.kind): r.line
           for r in plans.order_audit_log(spark, data_dir).collect()}
    assert got == expected
