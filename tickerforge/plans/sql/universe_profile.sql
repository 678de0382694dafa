WITH dims AS (
    SELECT 'asset_type' AS dimension, asset_type AS value, company_name FROM symbols
    UNION ALL SELECT 'exchange', exchange, company_name FROM symbols
    UNION ALL SELECT 'is_etf', CAST(is_etf AS VARCHAR), company_name FROM symbols
    UNION ALL SELECT 'is_active', CAST(is_active AS VARCHAR), company_name FROM symbols
)
SELECT dimension, value, count(*) AS n,
       count(*) FILTER (WHERE company_name IS NULL) AS null_names,
       count(*) FILTER (WHERE company_name IS NOT NULL AND regexp_full_match(company_name, '\s*')) AS blank_names
FROM dims GROUP BY dimension, value
