WITH s AS (
    SELECT ticker, trade_date, price_close FROM ohlcv
    WHERE trade_date >= (SELECT max(trade_date) - INTERVAL 10 DAY FROM ohlcv)
      AND price_close > 0 AND NOT isnan(price_close)
)
SELECT ticker, trade_date, ln(price_close / prev) FROM (
    SELECT *, lag(price_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM s)
WHERE prev IS NOT NULL
