WITH rules AS (
    SELECT ticker,
           CASE WHEN lower(asset_type) = 'mutual fund' THEN 'mutual_fund'
                WHEN company_name IS NULL OR company_name = '' OR lower(company_name) = 'null' THEN 'nameless'
                WHEN length(ticker) > 4 AND regexp_matches(ticker, '[UWR]$') THEN 'warrant_like'
                WHEN ticker IN ('WPAU', 'VITU', 'TTOU', 'TSYU', 'TBAU', 'RMGU', 'PICU', 'OACU', 'MBDU',
                                'LTNU', 'LCPU', 'JWSU', 'FTWU', 'FMGU', 'ETAU', 'DGCU', 'BNNR', 'BMYR')
                     THEN 'known_junk'
                WHEN regexp_matches(ticker, '-[A-IK-Z]$') OR ticker = 'J' THEN 'share_class' END AS rule
    FROM symbols
), hits AS (
    SELECT ticker, rule FROM rules WHERE rule IS NOT NULL
    UNION ALL SELECT e.ticker, 'excluded' FROM excluded_tickers e
    WHERE EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = e.ticker)
       OR EXISTS (SELECT 1 FROM stocks k WHERE k.ticker = e.ticker)
)
SELECT ticker, min(rule) AS rule FROM hits GROUP BY ticker
