"""Fundamentals: merge landed statements, derive ratios, per-share measures,
the Altman Z score, and the per-ticker factors the screener uses.

The three statement kinds are merged with one grouped aggregation on
``(symbol, date, period)`` instead of three joins: each kind contributes the
row with its largest ``seq`` through a conditional ``max_by``, and a period is
kept only when all three kinds are present.  That is a single shuffle with a
map-side partial aggregate, so repeated deliveries of one key never pile up
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.core import nan_to_null, parse_iso_date, safe_div
from tickerforge.operators.keyed import latest_by

KINDS = ("income", "balance", "cashflow")

# Vendor statement field -> fundamentals column, per statement kind.
FIELD_MAP = {
    "income": {
        "revenue": "revenue",
        "operatingIncome": "ebit",
        "netIncome": "net_income",
        "weightedAverageShsOutDil": "shares_outstanding",
    },
    "balance": {
        "totalAssets": "total_assets",
        "totalLiabilities": "total_liabilities",
        "totalEquity": "equity",
        "retainedEarnings": "retained_earnings",
        "totalCurrentAssets": "current_assets",
        "totalCurrentLiabilities": "current_liabilities",
        "totalDebt": "total_debt",
        "cashAndCashEquivalents": "cash_and_equiv",
    },
    "cashflow": {
        "netCashProvidedByOperatingActivities": "cfo",
        "netCashUsedForInvestingActivites": "cfi",
        "netCashUsedProvidedByFinancingActivities": "cff",
        "capitalExpenditure": "capex",
    },
}

FUNDAMENTAL_COLUMNS = [
    "ticker", "period_end_date", "filing_date", "report_type", "revenue", "ebit",
    "net_income", "total_assets", "total_liabilities", "equity", "retained_earnings",
    "current_assets", "current_liabilities", "total_debt", "cash_and_equiv", "cfo",
    "cfi", "cff", "capex", "shares_outstanding",
]

RATIO_COLUMNS = [
    "market_cap", "enterprise_value", "working_capital", "roe", "roa", "roic",
    "operating_margin", "net_margin", "asset_turnover", "cfo_to_ni",
    "capex_to_revenue", "fcf", "fcf_margin", "debt_to_equity", "debt_to_assets",
    "equity_ratio", "financial_leverage", "debt_to_ebit", "pe_ratio", "p_fcf_ratio",
    "pb_ratio", "ev_to_fcf", "ev_to_revenue", "ev_to_ebit",
]

PER_SHARE_COLUMNS = [
    "revenue_per_share", "ebit_per_share", "eps", "fcf_per_share", "cash_per_share",
    "book_value_per_share",
]

KEY = ["ticker", "period_end_date", "report_type"]


def merge_statements(statements: DataFrame) -> DataFrame:
    """Landed income, balance and cash-flow rows -> one fundamentals row per
    ``(symbol, date, period)`` present in all three kinds.

    Per kind the row with the largest ``seq`` wins (exact repeats share a seq
    and collapse).  ``capex`` is the absolute value with NULL read as 0.
    """
    aggs = []
    for kind in KINDS:
        fields = ["fillingDate"] if kind == "income" else []
        fields += list(FIELD_MAP[kind])
        payload = F.struct(*[nan_to_null(f).alias(f) if f != "fillingDate" else F.col(f)
                             for f in fields])
        aggs.append(
            F.max_by(payload, F.when(F.col("statement") == kind, F.col("seq"))).alias(kind)
        )
        aggs.append(F.count_if(F.col("statement") == kind).alias(f"n_{kind}"))
    merged = (
        statements.select("seq", "statement", "symbol", "date", "period", "fillingDate",
                          *[f for kind in KINDS for f in FIELD_MAP[kind]])
        .groupBy("symbol", "date", "period")
        .agg(*aggs)
        .filter(" AND ".join(f"n_{k} > 0" for k in KINDS))
    )
    cols = [
        F.col("symbol").alias("ticker"),
        parse_iso_date("date").alias("period_end_date"),
        parse_iso_date("income.fillingDate").alias("filing_date"),
        F.col("period").alias("report_type"),
    ]
    for kind in KINDS:
        for vendor, name in FIELD_MAP[kind].items():
            c = F.col(f"{kind}.{vendor}")
            if name == "capex":
                c = F.abs(F.coalesce(c, F.lit(0.0)))
            cols.append(c.alias(name))
    return merged.select(*cols).select(*FUNDAMENTAL_COLUMNS)


def statement_rejects(statements: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Tickers with landed statements but no period present in all three kinds."""
    landed = statements.select(F.col("symbol").alias("ticker")).distinct()
    return (
        landed.join(fundamentals.select("ticker").distinct(), "ticker", "left_anti")
        .withColumn("reason", F.lit("no_joined_period"))
    )


def load_report(targets: DataFrame, landed: DataFrame, loaded: DataFrame) -> DataFrame:
    """How each target's load went: ``loaded``, ``failed`` (statements landed,
    but no period is in all three kinds) or ``no_data``, with the number of
    loaded periods and the newest one's end."""
    periods = loaded.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("periods"), F.max("period_end_date").alias("latest_period_end"))
    seen = landed.select(F.col("symbol").alias("ticker"), F.lit(True).alias("landed")).distinct()
    status = (F.when(F.col("periods") > 0, F.lit("loaded")).when(F.col("landed"), F.lit("failed"))
              .otherwise(F.lit("no_data")))
    return targets.select("ticker").distinct().join(seen, "ticker", "left").join(periods, "ticker", "left").select(
        "ticker", status.alias("status"), F.coalesce("periods", F.lit(0)).cast("long").alias("periods"),
        "latest_period_end")


def statement_ingest(
    statements: DataFrame, limit_annual: int = 5, limit_quarterly: int = 20
) -> DataFrame:
    """Per kind and symbol keep the newest ``limit_annual`` fiscal years and
    ``limit_quarterly`` quarters, as a request with those limits would return.
    """
    latest = (
        statements.groupBy("statement", "symbol", "date", "period")
        .agg(F.max("seq").alias("seq"))
        .withColumn("period_end_date", parse_iso_date("date"))
        .filter(F.col("period_end_date").isNotNull())
        .withColumn(
            "freq",
            F.when(F.col("period") == "FY", F.lit("A")).when(
                F.col("period").isin("Q1", "Q2", "Q3", "Q4"), F.lit("Q")
            ),
        )
        .filter(F.col("freq").isNotNull())
    )
    w = Window.partitionBy("statement", "symbol", "freq").orderBy(
        F.col("period_end_date").desc(), F.col("period").desc()
    )
    ranked = latest.withColumn("rn", F.row_number().over(w))
    keep = F.when(F.col("freq") == "A", F.col("rn") <= limit_annual).otherwise(
        F.col("rn") <= limit_quarterly
    )
    return ranked.filter(keep).select(
        "statement", "symbol", "period_end_date", "period", "seq"
    )


def combine_periods(annual: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Annual and quarterly statement frames as one, matched by column name."""
    return annual.unionByName(quarterly, allowMissingColumns=True)


# --------------------------------------------------------------------------
# Prices for fiscal periods
# --------------------------------------------------------------------------


def price_on_period_end(fundamentals: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """Fundamentals rows joined to the bar dated exactly the period end."""
    bars = ohlcv.select(
        "ticker",
        F.col("trade_date").alias("period_end_date"),
        nan_to_null("price_close").alias("price_close"),
    )
    return fundamentals.join(bars, ["ticker", "period_end_date"], "inner")


def period_price_asof(fundamentals: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """Forward as-of join: per (ticker, period end) the first bar on or after it.

    Periods and bars are unioned into one per-ticker time line and scanned
    from the newest date backwards; a running ``last(bar, ignorenulls)`` then
    carries the nearest later bar onto each period.  A ticker's time line is
    bounded by its calendar (one bar per day), so the window never holds more
    than one history.
    """
    periods = (
        fundamentals.select("ticker", "period_end_date")
        .filter(F.col("period_end_date").isNotNull())
        .distinct()
        .select("ticker", F.col("period_end_date").alias("d"), F.lit(1).alias("is_period"),
                F.lit(None).cast("struct<price_date:date,price_close:double>").alias("bar"))
    )
    bars = ohlcv.select(
        "ticker",
        F.col("trade_date").alias("d"),
        F.lit(0).alias("is_period"),
        F.struct(
            F.col("trade_date").alias("price_date"),
            nan_to_null("price_close").alias("price_close"),
        ).alias("bar"),
    )
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.col("d").desc(), F.col("is_period").asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line = periods.unionByName(bars).withColumn(
        "next_bar", F.last("bar", ignorenulls=True).over(w)
    )
    return line.filter((F.col("is_period") == 1) & F.col("next_bar").isNotNull()).select(
        "ticker",
        F.col("d").alias("period_end_date"),
        F.col("next_bar.price_date").alias("price_date"),
        F.col("next_bar.price_close").alias("price_close"),
    )


def price_next_bar(fundamentals: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """Fundamentals rows priced on the first bar on or after the period end."""
    return fundamentals.join(
        period_price_asof(fundamentals, ohlcv), ["ticker", "period_end_date"], "inner"
    )


# --------------------------------------------------------------------------
# Derived measures
# --------------------------------------------------------------------------


def _ratio_exprs(close: Column) -> list[Column]:
    c = F.col
    market_cap = close * c("shares_outstanding")
    ev = market_cap + c("total_debt") - c("cash_and_equiv")
    fcf = c("cfo") - c("capex")
    book = c("total_assets") - c("total_liabilities")
    return [
        market_cap.alias("market_cap"),
        ev.alias("enterprise_value"),
        (c("current_assets") - c("current_liabilities")).alias("working_capital"),
        safe_div(c("net_income"), c("equity")).alias("roe"),
        safe_div(c("net_income"), c("total_assets")).alias("roa"),
        safe_div(c("ebit"), book).alias("roic"),
        safe_div(c("ebit"), c("revenue")).alias("operating_margin"),
        safe_div(c("net_income"), c("revenue")).alias("net_margin"),
        safe_div(c("revenue"), c("total_assets")).alias("asset_turnover"),
        safe_div(c("cfo"), c("net_income")).alias("cfo_to_ni"),
        safe_div(c("capex"), c("revenue")).alias("capex_to_revenue"),
        fcf.alias("fcf"),
        safe_div(fcf, c("revenue")).alias("fcf_margin"),
        safe_div(c("total_liabilities"), c("equity")).alias("debt_to_equity"),
        safe_div(c("total_liabilities"), c("total_assets")).alias("debt_to_assets"),
        safe_div(c("equity"), c("total_assets")).alias("equity_ratio"),
        safe_div(c("total_assets"), c("equity")).alias("financial_leverage"),
        safe_div(c("total_debt"), c("ebit")).alias("debt_to_ebit"),
        safe_div(market_cap, c("net_income")).alias("pe_ratio"),
        safe_div(market_cap, fcf).alias("p_fcf_ratio"),
        safe_div(market_cap, c("equity")).alias("pb_ratio"),
        safe_div(ev, fcf).alias("ev_to_fcf"),
        safe_div(ev, c("revenue")).alias("ev_to_revenue"),
        safe_div(ev, c("ebit")).alias("ev_to_ebit"),
    ]


def fundamental_ratios(
    fundamentals: DataFrame, ohlcv: DataFrame, price_match: str = "exact"
) -> DataFrame:
    """The 24 ratios per fiscal period.

    ``price_match='exact'`` prices a period on the bar dated exactly its end,
    so weekend period ends get no row; ``'next'`` uses the first bar on or
    after the end and adds ``price_date``.
    """
    if price_match == "exact":
        priced = price_on_period_end(fundamentals, ohlcv)
        extra: list[str] = []
    elif price_match == "next":
        priced = price_next_bar(fundamentals, ohlcv)
        extra = ["price_date"]
    else:
        raise ValueError(f"price_match must be 'exact' or 'next', not {price_match!r}")
    return priced.select(*KEY, *_ratio_exprs(F.col("price_close")), *extra)


def fundamental_per_share(fundamentals: DataFrame) -> DataFrame:
    """Six per-share measures for every fiscal period, priced or not."""
    c = F.col
    sh = c("shares_outstanding")
    return fundamentals.select(
        *KEY,
        safe_div(c("revenue"), sh).alias("revenue_per_share"),
        safe_div(c("ebit"), sh).alias("ebit_per_share"),
        safe_div(c("net_income"), sh).alias("eps"),
        safe_div(c("cfo") - c("capex"), sh).alias("fcf_per_share"),
        safe_div(c("cash_and_equiv"), sh).alias("cash_per_share"),
        safe_div(c("total_assets") - c("total_liabilities"), sh).alias("book_value_per_share"),
    )


def altman_z(fundamentals: DataFrame, ohlcv: DataFrame) -> DataFrame:
    """Five-term Altman Z per fiscal period priced on its last day.

    ``(1.2 wc + 1.4 re + 3.3 ebit + revenue) / total_assets
    + 0.6 market_cap / total_liabilities``; NULL on a zero or NULL divisor.
    """
    c = F.col
    numerator = (
        F.lit(1.2) * (c("current_assets") - c("current_liabilities")) + F.lit(1.4) * c("retained_earnings")
        + F.lit(3.3) * c("ebit") + c("revenue")
    )
    market_cap = c("price_close") * c("shares_outstanding")
    z = safe_div(numerator, c("total_assets")) + F.lit(0.6) * safe_div(market_cap, c("total_liabilities"))
    return price_on_period_end(fundamentals, ohlcv).select(*KEY, z.alias("z_score"))


# --------------------------------------------------------------------------
# Per-ticker screener factors
# --------------------------------------------------------------------------


def latest_ebit(fundamentals: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Newest non-NULL EBIT among quarterly rows, per ticker (or other key ``by``)."""
    q = fundamentals.filter(
        F.col("report_type").isin("Q1", "Q2", "Q3", "Q4")
        & F.col("ebit").isNotNull()
        & F.col("period_end_date").isNotNull()
    )
    return q.groupBy(*by).agg(
        F.max_by("ebit", F.struct("period_end_date", "report_type")).alias("ebit")
    )


def revenue_cagr(fundamentals: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Three-year revenue CAGR from the four newest fiscal years with revenue
    above 0; NULL with fewer than four.  Gaps between years are ignored."""
    fy = fundamentals.filter(
        (F.col("report_type") == "FY") & (F.col("revenue") > 0)
    ).select(*by, "period_end_date", "revenue")
    w = Window.partitionBy(*by).orderBy(F.col("period_end_date").desc_nulls_last())
    ranked = fy.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 4)
    agg = ranked.groupBy(*by).agg(
        F.max(F.when(F.col("rn") == 1, F.col("revenue"))).alias("r1"),
        F.max(F.when(F.col("rn") == 4, F.col("revenue"))).alias("r4"),
    )
    cagr = F.when(
        F.col("r4").isNotNull(),
        F.pow(F.col("r1") / F.col("r4"), F.lit(1.0) / F.lit(3.0)) - F.lit(1.0),
    )
    return agg.select(*by, cagr.alias("cagr_3y"))


def latest_market_cap(ratios: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Per ticker the newest non-NULL market cap with the P/E of that period;
    on a shared period end FY wins over quarters, then the larger label."""
    rows = ratios.filter(F.col("market_cap").isNotNull())
    order = F.struct(
        "period_end_date",
        (F.col("report_type") == "FY").cast("int").alias("is_fy"),
        "report_type",
    )
    return latest_by(
        rows.select(*by, "period_end_date", "report_type", "market_cap", "pe_ratio"),
        by,
        order,
    )

