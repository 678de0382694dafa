WITH r AS (
    SELECT ticker, trade_date, ln(price_close / lag(price_close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS lr
    FROM ohlcv WHERE price_close > 0 AND NOT isnan(price_close)
), latest AS (
    SELECT ticker, lr, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
    FROM r WHERE lr IS NOT NULL
), agg AS (
    SELECT ticker, sum(lr) AS cumulative_return, count(*) AS data_points
    FROM latest WHERE rn <= 252 GROUP BY ticker HAVING 5 * count(*) >= 4 * 252
)
SELECT ticker, cumulative_return, data_points,
       100.0 * percent_rank() OVER (ORDER BY round(cumulative_return, 10)) AS rs_percentile
FROM agg
