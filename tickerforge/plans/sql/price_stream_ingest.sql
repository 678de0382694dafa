WITH landed AS (
    SELECT DISTINCT seq, ticker,
           try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS trade_date,
           CASE WHEN NOT isnan(adjOpen) THEN adjOpen END AS price_open,
           CASE WHEN NOT isnan(adjHigh) THEN adjHigh END AS price_high,
           CASE WHEN NOT isnan(adjLow) THEN adjLow END AS price_low,
           CASE WHEN NOT isnan(adjClose) THEN adjClose END AS price_close,
           CASE WHEN NOT isnan(close) THEN close END AS close_unadj,
           adjVolume AS volume,
           CASE WHEN NOT isnan(divCash) THEN divCash END AS dividend,
           CASE WHEN NOT isnan(splitFactor) THEN splitFactor END AS split
    FROM bar_batches WHERE regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}')
), win AS (
    SELECT * EXCLUDE (seq, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq DESC) AS rn
        FROM landed WHERE trade_date IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM ohlcv o WHERE NOT EXISTS (
    SELECT 1 FROM win w WHERE w.ticker = o.ticker AND w.trade_date = o.trade_date)
UNION ALL SELECT * FROM win
