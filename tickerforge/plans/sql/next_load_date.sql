SELECT coalesce(max(trade_date) + INTERVAL 1 DAY, DATE '2015-01-01')::DATE AS next_date FROM ohlcv
