WITH
{fundamentals_rows},
p AS (
    SELECT f.*, o.price_close * f.shares_outstanding AS mc
    FROM fundamentals f JOIN ohlcv o ON o.ticker = f.ticker AND o.trade_date = f.period_end_date
)
SELECT ticker, period_end_date, report_type,
       (1.2 * (current_assets - current_liabilities) + 1.4 * retained_earnings + 3.3 * ebit + revenue)
           / nullif(total_assets, 0) + 0.6 * mc / nullif(total_liabilities, 0) AS z_score
FROM p
