SELECT DISTINCT 'listing' AS kind, ticker FROM listings l
WHERE ticker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = l.ticker)
  AND NOT EXISTS (SELECT 1 FROM excluded_tickers e WHERE e.ticker = l.ticker)
UNION
SELECT 'stock', ticker FROM symbols s
WHERE asset_type = 'stock' AND NOT EXISTS (SELECT 1 FROM stocks k WHERE k.ticker = s.ticker)
