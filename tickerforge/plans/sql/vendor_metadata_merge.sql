WITH u AS ({universe_build_body}),
q AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) AS rn
        FROM company_meta WHERE source = 'quote') WHERE rn = 1
), o AS (
    SELECT upper(ticker) AS k,
           CASE WHEN longName IS NULL OR longName = '' THEN shortName ELSE longName END AS company_name,
           CASE WHEN quoteType IS NULL THEN NULL WHEN quoteType = 'ETF' THEN 1 ELSE 0 END AS is_etf,
           sector, industry, exchange
    FROM q
)
SELECT u.ticker, coalesce(o.company_name, u.company_name), coalesce(o.is_etf, u.is_etf)::SMALLINT,
       u.is_active, u.start_date, u.end_date, o.sector, o.industry, coalesce(o.exchange, u.exchange),
       u.asset_type
FROM u LEFT JOIN o ON o.k = upper(u.ticker)
WHERE lower(u.asset_type) IN ('stock', 'etf', 'index')
