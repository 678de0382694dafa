SELECT * FROM ohlcv WHERE NOT coalesce(trade_date BETWEEN DATE '2024-12-16' AND DATE '2024-12-20', false)
