SELECT ticker, company_name, exchange, 'stock' AS asset_type, 0::SMALLINT AS is_etf, 1::SMALLINT AS is_active,
       DATE '2025-01-02' AS date_loaded
FROM stocks k
WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = k.ticker)
  AND NOT EXISTS (SELECT 1 FROM excluded_tickers e WHERE e.ticker = k.ticker)
