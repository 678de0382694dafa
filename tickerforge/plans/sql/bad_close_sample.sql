SELECT ticker, trade_date, price_close, volume FROM ohlcv
WHERE price_close = 0 OR price_close IS NULL
ORDER BY ticker COLLATE C, trade_date LIMIT 100
