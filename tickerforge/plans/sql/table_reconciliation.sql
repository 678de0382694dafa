WITH l AS (
    SELECT ticker, lower(assetType) AS lt FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn
        FROM listings WHERE ticker IS NOT NULL) WHERE rn = 1
)
SELECT 'dropped_listing', ticker FROM symbols s
WHERE is_active = 1 AND NOT EXISTS (SELECT 1 FROM l WHERE l.ticker = s.ticker)
UNION SELECT 'new_listing', ticker FROM l WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = l.ticker)
UNION SELECT 'recoverable_name', ticker FROM symbols s
WHERE company_name IS NULL AND EXISTS (SELECT 1 FROM company_meta c WHERE c.ticker = s.ticker
                                       AND c.source = 'quote' AND c.longName IS NOT NULL)
UNION SELECT 'type_mismatch', s.ticker FROM symbols s JOIN l ON l.ticker = s.ticker WHERE s.asset_type <> l.lt
UNION SELECT 'missing_stock_row', ticker FROM symbols s
WHERE asset_type = 'stock' AND NOT EXISTS (SELECT 1 FROM stocks k WHERE k.ticker = s.ticker)
UNION SELECT 'orphan_stock', ticker FROM stocks k WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = k.ticker)
UNION SELECT 'excluded_present', ticker FROM excluded_tickers e
WHERE EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = e.ticker)
   OR EXISTS (SELECT 1 FROM stocks k WHERE k.ticker = e.ticker)
