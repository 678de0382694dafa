WITH q AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) AS rn
        FROM company_meta WHERE source = 'quote') WHERE rn = 1 AND quoteType = 'EQUITY'
), b AS (
    SELECT ticker, CASE WHEN longName IS NULL OR longName = '' THEN shortName ELSE longName END AS company_name,
           industry, sector, exchange
    FROM q
), good AS (SELECT * FROM b WHERE company_name IS NOT NULL)
SELECT * FROM stocks s WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.ticker = s.ticker)
UNION ALL SELECT * FROM good
