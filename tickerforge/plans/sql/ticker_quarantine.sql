WITH bad AS (
    SELECT ticker, max(trade_date) FILTER (WHERE dayofweek(trade_date) NOT IN (0, 6)) AS end_day
    FROM ohlcv GROUP BY ticker
    HAVING count(*) FILTER (WHERE dayofweek(trade_date) IN (0, 6)) > 0
)
SELECT s.ticker, s.company_name, s.exchange, s.asset_type, s.is_etf, s.start_date,
       CASE WHEN b.ticker IS NOT NULL THEN b.end_day ELSE s.end_date END,
       CASE WHEN b.ticker IS NOT NULL THEN 0 ELSE s.is_active END::SMALLINT, s.date_loaded
FROM symbols s LEFT JOIN bad b ON b.ticker = s.ticker
