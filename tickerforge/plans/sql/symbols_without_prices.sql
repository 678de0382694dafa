SELECT ticker, asset_type, is_active FROM symbols s
WHERE NOT EXISTS (SELECT 1 FROM ohlcv o WHERE o.ticker = s.ticker)
