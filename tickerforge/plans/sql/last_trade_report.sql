SELECT s.ticker, s.company_name, s.asset_type, l.last_trade_date
FROM symbols s LEFT JOIN (SELECT ticker, max(trade_date) AS last_trade_date FROM ohlcv GROUP BY ticker) l
  ON l.ticker = s.ticker
WHERE s.is_active = 1 AND (l.last_trade_date IS NULL OR l.last_trade_date < DATE '2024-12-02')
