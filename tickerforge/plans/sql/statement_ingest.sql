WITH k AS (
    SELECT statement, symbol, date, period, max(seq) AS seq FROM statements
    GROUP BY statement, symbol, date, period
), d AS (
    SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS period_end_date,
           CASE WHEN period = 'FY' THEN 'A' WHEN period IN ('Q1', 'Q2', 'Q3', 'Q4') THEN 'Q' END AS freq
    FROM k WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
), r AS (
    SELECT *, row_number() OVER (PARTITION BY statement, symbol, freq
                                 ORDER BY period_end_date DESC, period DESC) AS rn
    FROM d WHERE freq IS NOT NULL AND period_end_date IS NOT NULL
)
SELECT statement, symbol, period_end_date, period, seq FROM r
WHERE (freq = 'A' AND rn <= 5) OR (freq = 'Q' AND rn <= 20)
