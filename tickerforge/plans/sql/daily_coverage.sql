SELECT trade_date, count(DISTINCT ticker) AS tickers FROM ohlcv
WHERE trade_date >= DATE '2024-01-01' GROUP BY trade_date
