WITH ingest AS ({bar_batch_ingest_body}),
gate AS (SELECT passes FROM ({price_batch_validation_body})),
win AS (
    SELECT * EXCLUDE (seq, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq DESC) AS rn
        FROM ingest)
    WHERE rn = 1 AND (SELECT passes FROM gate)
)
SELECT * FROM ohlcv o WHERE NOT EXISTS (
    SELECT 1 FROM win w WHERE w.ticker = o.ticker AND w.trade_date = o.trade_date)
UNION ALL SELECT * FROM win
