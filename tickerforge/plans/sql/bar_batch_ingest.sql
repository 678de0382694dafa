WITH b AS (
    SELECT DISTINCT seq, ticker,
           CASE WHEN regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS trade_date,
           CASE WHEN NOT isnan(adjOpen) THEN adjOpen END AS price_open,
           CASE WHEN NOT isnan(adjHigh) THEN adjHigh END AS price_high,
           CASE WHEN NOT isnan(adjLow) THEN adjLow END AS price_low,
           CASE WHEN NOT isnan(adjClose) THEN adjClose END AS price_close,
           CASE WHEN NOT isnan(close) THEN close END AS close_unadj,
           adjVolume AS volume,
           CASE WHEN NOT isnan(divCash) THEN divCash END AS dividend,
           CASE WHEN NOT isnan(splitFactor) THEN splitFactor END AS split
    FROM bar_batches
)
SELECT * FROM b WHERE trade_date BETWEEN DATE '2015-01-01' AND DATE '2025-01-01'
