SELECT DISTINCT seq, ticker, CASE WHEN date IS NULL THEN 'null_date' ELSE 'unparseable_date' END AS reason
FROM bar_batches
WHERE NOT coalesce(regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}')
                   AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
