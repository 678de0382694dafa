SELECT ticker, company_name,
       coalesce(company_name IS NOT NULL AND company_name <> '' AND lower(company_name) <> 'null', false) AS usable
FROM symbols
