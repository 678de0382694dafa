WITH p AS (
    SELECT ticker, profile[1].sector AS sector, profile[1].industry AS industry FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) AS rn
        FROM company_meta WHERE source = 'profile') WHERE rn = 1
)
SELECT k.ticker,
       CASE WHEN (k.sector IS NULL OR k.industry IS NULL) AND (p.sector IS NOT NULL OR p.industry IS NOT NULL)
            THEN p.sector ELSE k.sector END,
       CASE WHEN (k.sector IS NULL OR k.industry IS NULL) AND (p.sector IS NOT NULL OR p.industry IS NOT NULL)
            THEN p.industry ELSE k.industry END
FROM stocks k LEFT JOIN p ON p.ticker = k.ticker
