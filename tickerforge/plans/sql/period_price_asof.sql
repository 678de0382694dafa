WITH
{fundamentals_rows},
periods AS (SELECT DISTINCT ticker, period_end_date FROM fundamentals WHERE period_end_date IS NOT NULL),
matched AS (
    SELECT p.ticker, p.period_end_date,
           (SELECT min(o.trade_date) FROM ohlcv o
            WHERE o.ticker = p.ticker AND o.trade_date >= p.period_end_date) AS price_date
    FROM periods p
)
SELECT m.ticker, m.period_end_date, m.price_date, o.price_close
FROM matched m JOIN ohlcv o ON o.ticker = m.ticker AND o.trade_date = m.price_date
