SELECT ticker, nullif(company_name, ''), nullif(exchange, ''), nullif(asset_type, ''),
       coalesce(is_etf, 0)::SMALLINT, start_date, end_date, coalesce(is_active, 0)::SMALLINT, date_loaded
FROM symbols
