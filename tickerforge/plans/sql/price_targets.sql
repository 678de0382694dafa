SELECT ticker, company_name, asset_type FROM symbols
WHERE is_active = 1 AND asset_type IS NOT NULL AND asset_type <> 'index'
