WITH q AS (
    SELECT ticker, longName FROM (
        SELECT ticker, longName, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn
        FROM company_meta WHERE source = 'quote' AND longName IS NOT NULL)
    WHERE rn = 1
)
SELECT s.ticker, coalesce(s.company_name, q.longName),
       s.company_name IS NULL AND q.longName IS NOT NULL
FROM symbols s LEFT JOIN q ON q.ticker = s.ticker
