WITH b AS ({universe_build_body}),
n AS (
    SELECT ticker, nullif(company_name, '') AS company_name, nullif(exchange, '') AS exchange,
           nullif(asset_type, '') AS asset_type, coalesce(is_etf, 0)::SMALLINT AS is_etf,
           start_date, end_date, coalesce(is_active, 0)::SMALLINT AS is_active,
           DATE '2025-01-02' AS date_loaded
    FROM b WHERE ticker IS NOT NULL
)
SELECT ticker, company_name, exchange, asset_type, is_etf, start_date, end_date, is_active, date_loaded
FROM symbols s WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ticker = s.ticker)
UNION ALL
SELECT * FROM n
