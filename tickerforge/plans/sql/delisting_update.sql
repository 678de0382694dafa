WITH l AS (
    SELECT ticker, CASE WHEN isActive = false THEN 0 ELSE 1 END AS la,
           CASE WHEN isActive = false AND regexp_full_match(endDate, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(endDate, '%Y-%m-%d')::DATE END AS le
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn
          FROM listings WHERE ticker IS NOT NULL) WHERE rn = 1
)
SELECT s.ticker,
       CASE WHEN l.ticker IS NOT NULL AND s.is_active = 1 AND l.la = 0 THEN 0
            WHEN l.ticker IS NOT NULL AND l.le IS NOT NULL THEN l.la
            ELSE s.is_active END::SMALLINT,
       CASE WHEN l.ticker IS NOT NULL AND s.is_active = 1 AND l.la = 0 THEN DATE '2025-01-02'
            WHEN l.ticker IS NOT NULL AND l.le IS NOT NULL THEN l.le
            ELSE s.end_date END
FROM symbols s LEFT JOIN l ON l.ticker = s.ticker
