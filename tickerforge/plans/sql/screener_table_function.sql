WITH
{fundamentals_rows},
bars AS (
    SELECT ticker, trade_date, CASE WHEN NOT isnan(price_close) THEN price_close END AS price_close
    FROM ohlcv
),
returns AS (
    SELECT ticker, trade_date,
           ln(price_close / lag(price_close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS log_return
    FROM bars WHERE price_close > 0
),
trail_sum AS (
    SELECT ticker, sum(log_return) AS s, count(*) AS n
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
          FROM returns WHERE log_return IS NOT NULL)
    WHERE rn <= 252
    GROUP BY ticker
    HAVING 5 * count(*) >= 4 * 252
),
pct AS (
    SELECT ticker, 100.0 * percent_rank() OVER (ORDER BY round(s, 10)) AS rs_percentile FROM trail_sum
),
price AS (
    SELECT ticker, price_close AS current_price FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM bars)
    WHERE rn = 1
),
ebit AS (
    SELECT ticker, ebit FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_end_date DESC, report_type DESC) AS rn
        FROM fundamentals
        WHERE report_type IN ('Q1', 'Q2', 'Q3', 'Q4') AND ebit IS NOT NULL AND period_end_date IS NOT NULL)
    WHERE rn = 1
),
fy AS (
    SELECT ticker, revenue,
           row_number() OVER (PARTITION BY ticker ORDER BY period_end_date DESC) AS rn
    FROM fundamentals WHERE report_type = 'FY' AND revenue > 0
),
cagr AS (
    SELECT ticker,
           CASE WHEN max(CASE WHEN rn = 4 THEN revenue END) IS NOT NULL
                THEN pow(max(CASE WHEN rn = 1 THEN revenue END)
                         / max(CASE WHEN rn = 4 THEN revenue END), 1.0 / 3.0) - 1 END AS cagr_3y
    FROM fy GROUP BY ticker
),
cap AS (
    SELECT ticker, market_cap, pe_ratio FROM (
        SELECT f.ticker, b.price_close * f.shares_outstanding AS market_cap,
               b.price_close * f.shares_outstanding / nullif(f.net_income, 0) AS pe_ratio,
               row_number() OVER (PARTITION BY f.ticker ORDER BY f.period_end_date DESC,
                                  (f.report_type = 'FY') DESC, f.report_type DESC) AS rn
        FROM fundamentals f JOIN bars b
          ON b.ticker = f.ticker AND b.trade_date = f.period_end_date
        WHERE b.price_close * f.shares_outstanding IS NOT NULL)
    WHERE rn = 1
)
SELECT s.ticker, s.company_name, s.sector, s.industry, s.exchange,
       round(p.current_price, 2) AS current_price,
       round(c.market_cap, 0) AS market_cap,
       round(r.rs_percentile, 2) AS rs_percentile,
       round(e.ebit, 0) AS ebit,
       round(g.cagr_3y, 4) AS revenue_cagr_3y,
       round(c.pe_ratio, 2) AS pe_ratio
FROM stocks s
JOIN price p ON p.ticker = s.ticker
JOIN pct r ON r.ticker = s.ticker
JOIN ebit e ON e.ticker = s.ticker
JOIN cagr g ON g.ticker = s.ticker
JOIN cap c ON c.ticker = s.ticker
WHERE p.current_price >= 35 AND c.market_cap >= 5e7 AND e.ebit >= 1e7
  AND g.cagr_3y >= 0.10 AND r.rs_percentile >= 80
ORDER BY r.rs_percentile DESC, c.market_cap DESC
