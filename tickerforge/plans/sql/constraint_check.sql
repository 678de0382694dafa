SELECT 'symbols' AS table_name, 'duplicate_key' AS "check", ticker, NULL::DATE AS trade_date, count(*) AS n
FROM symbols WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
UNION ALL SELECT 'stocks', 'duplicate_key', ticker, NULL, count(*) FROM stocks
WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
UNION ALL SELECT 'excluded_tickers', 'duplicate_key', ticker, NULL, count(*) FROM excluded_tickers
WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
UNION ALL SELECT 'symbols', 'null_key', NULL, NULL, count(*) FROM symbols WHERE ticker IS NULL HAVING count(*) > 0
UNION ALL SELECT 'stocks', 'null_key', NULL, NULL, count(*) FROM stocks WHERE ticker IS NULL HAVING count(*) > 0
UNION ALL SELECT 'excluded_tickers', 'null_key', NULL, NULL, count(*) FROM excluded_tickers WHERE ticker IS NULL HAVING count(*) > 0
UNION ALL SELECT 'stocks', 'null_name', ticker, NULL, count(*) FROM stocks WHERE company_name IS NULL GROUP BY ticker
UNION ALL SELECT 'ohlcv', 'duplicate_key', ticker, trade_date, count(*) FROM ohlcv
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL GROUP BY ticker, trade_date HAVING count(*) > 1
UNION ALL SELECT 'ohlcv', 'null_key', NULL, NULL, count(*) FROM ohlcv
WHERE ticker IS NULL OR trade_date IS NULL HAVING count(*) > 0
UNION ALL SELECT 'ohlcv', 'missing_symbol', o.ticker, NULL, count(*) FROM ohlcv o
WHERE o.ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = o.ticker)
GROUP BY o.ticker
