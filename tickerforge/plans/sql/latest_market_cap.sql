WITH
{fundamentals_rows},
priced AS (
    SELECT f.ticker, f.period_end_date, f.report_type,
           o.price_close * f.shares_outstanding AS market_cap,
           o.price_close * f.shares_outstanding / nullif(f.net_income, 0) AS pe_ratio
    FROM fundamentals f JOIN ohlcv o ON o.ticker = f.ticker AND o.trade_date = f.period_end_date
)
SELECT ticker, period_end_date, report_type, market_cap, pe_ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_end_date DESC,
                                 (report_type = 'FY') DESC, report_type DESC) AS rn
    FROM priced WHERE market_cap IS NOT NULL)
WHERE rn = 1
