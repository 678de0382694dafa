SELECT ticker, trade_date, ln(price_close / prev) AS log_return
FROM (SELECT ticker, trade_date, price_close,
             lag(price_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev
      FROM ohlcv WHERE price_close > 0 AND NOT isnan(price_close))
WHERE prev IS NOT NULL
