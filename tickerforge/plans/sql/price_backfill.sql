WITH ingest AS ({bar_batch_ingest_body}),
win AS (
    SELECT * EXCLUDE (seq, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq DESC) AS rn
        FROM ingest)
    WHERE rn = 1
), gate AS (
    SELECT count(*) FILTER (WHERE coalesce(price_close <= 0, false) OR coalesce(price_high < price_low, false)
                            OR coalesce(price_close > 2 * price_high, false) OR coalesce(volume < 0, false))
           <= 1000 AS passes
    FROM win
), ok AS (SELECT * FROM win WHERE (SELECT passes FROM gate))
SELECT * FROM ohlcv o WHERE NOT EXISTS (
    SELECT 1 FROM ok w WHERE w.ticker = o.ticker AND w.trade_date = o.trade_date)
UNION ALL SELECT * FROM ok
