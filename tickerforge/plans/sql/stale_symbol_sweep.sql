WITH last AS (SELECT ticker, max(trade_date) AS last_bar FROM ohlcv GROUP BY ticker),
flag AS (
    SELECT s.ticker, s.is_active, s.end_date, l.last_bar,
           coalesce(s.is_active = 1 AND s.asset_type IS NOT NULL AND s.asset_type <> 'index'
                    AND s.date_loaded < DATE '2024-12-03'
                    AND (l.last_bar IS NULL OR l.last_bar < DATE '2024-12-03'), false) AS stale
    FROM symbols s LEFT JOIN last l ON l.ticker = s.ticker
)
SELECT ticker, CASE WHEN stale THEN 0 ELSE is_active END::SMALLINT,
       CASE WHEN stale THEN coalesce(last_bar, DATE '2025-01-02') ELSE end_date END
FROM flag
