SELECT ticker, reason, date_excluded FROM excluded_tickers
UNION ALL
SELECT DISTINCT ticker, 'no_company_name', DATE '2025-01-02' FROM symbols s
WHERE (company_name IS NULL OR company_name = '' OR lower(company_name) = 'null')
  AND NOT EXISTS (SELECT 1 FROM excluded_tickers e WHERE e.ticker = s.ticker)
