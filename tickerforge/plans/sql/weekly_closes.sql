WITH b AS (
    SELECT ticker, trade_date, price_close,
           (trade_date + to_days(CAST((5 - dayofweek(trade_date) + 7) % 7 AS INTEGER)))::DATE AS week_end
    FROM ohlcv
), bounds AS (SELECT min(week_end) AS lo, max(week_end) AS hi FROM b),
grid AS (
    SELECT t.ticker, g.week_end::DATE AS week_end
    FROM (SELECT DISTINCT ticker FROM b) t,
         bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 7 DAY) AS g(week_end)
), wk AS (
    SELECT ticker, week_end, arg_max(price_close, trade_date) AS close
    FROM b WHERE price_close IS NOT NULL GROUP BY ticker, week_end
)
SELECT g.ticker, g.week_end, wk.close FROM grid g
LEFT JOIN wk ON wk.ticker = g.ticker AND wk.week_end = g.week_end
