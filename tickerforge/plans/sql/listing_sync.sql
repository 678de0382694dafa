WITH l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn
                   FROM listings WHERE ticker IS NOT NULL) WHERE rn = 1
)
SELECT s.ticker, s.company_name, s.exchange, s.asset_type, s.is_etf, s.start_date, s.end_date,
       CASE WHEN l.ticker IS NULL THEN 0 WHEN s.is_active IS NULL THEN 1 ELSE s.is_active END::SMALLINT,
       s.date_loaded
FROM symbols s LEFT JOIN l ON l.ticker = s.ticker
UNION ALL
SELECT l.ticker, l.name, l.exchange, lower(l.assetType),
       CASE WHEN lower(l.assetType) IN ('fund', 'trust') THEN 0 END::SMALLINT,
       NULL::DATE, NULL::DATE, 1::SMALLINT, NULL::DATE
FROM l WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = l.ticker)
