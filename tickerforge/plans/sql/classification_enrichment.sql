WITH q AS (
    SELECT ticker, sector, industry FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) AS rn
        FROM company_meta WHERE source = 'quote') WHERE rn = 1
), p AS (
    SELECT ticker, profile[1].sector AS sector, profile[1].industry AS industry FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) AS rn
        FROM company_meta WHERE source = 'profile') WHERE rn = 1
)
SELECT k.ticker,
       CASE WHEN q.industry IS NULL OR trim(q.industry, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = '' THEN coalesce(q.sector, p.sector) ELSE q.sector END,
       CASE WHEN q.industry IS NULL OR trim(q.industry, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = '' THEN coalesce(q.industry, p.industry) ELSE q.industry END
FROM stocks k LEFT JOIN q ON q.ticker = k.ticker LEFT JOIN p ON p.ticker = k.ticker
