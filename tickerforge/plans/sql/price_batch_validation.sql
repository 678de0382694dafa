WITH b AS (
    SELECT ticker,
           try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS trade_date,
           CASE WHEN NOT isnan(adjClose) THEN adjClose END AS c,
           CASE WHEN NOT isnan(adjHigh) THEN adjHigh END AS h,
           CASE WHEN NOT isnan(adjLow) THEN adjLow END AS l, adjVolume AS v
    FROM bar_batches WHERE regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}')
), ok AS (SELECT * FROM b WHERE trade_date IS NOT NULL)
SELECT total_rows, duplicate_keys, anomalies, anomalies <= 1000 AS passes FROM (
    SELECT (SELECT count(*) FROM ok) AS total_rows,
           (SELECT count(*) FROM (SELECT ticker, trade_date FROM ok GROUP BY ALL HAVING count(*) > 1))
               AS duplicate_keys,
           (SELECT count(*) FROM ok WHERE coalesce(c <= 0, false) OR coalesce(h < l, false)
                                       OR coalesce(c > 2 * h, false) OR coalesce(v < 0, false))
               AS anomalies)
