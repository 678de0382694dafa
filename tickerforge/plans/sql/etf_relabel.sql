SELECT ticker,
       CASE WHEN asset_type = 'stock' AND company_name IS NOT NULL
                 AND (contains(lower(company_name), ' etf ') OR ends_with(lower(company_name), 'etf'))
            THEN 'etf' ELSE asset_type END AS asset_type,
       CASE WHEN asset_type = 'stock' AND company_name IS NOT NULL
                 AND (contains(lower(company_name), ' etf ') OR ends_with(lower(company_name), 'etf'))
            THEN 1 ELSE is_etf END::SMALLINT AS is_etf
FROM symbols
