WITH t AS (SELECT seq, ticker, assetType, upper(ticker) AS u, lower(assetType) AS y FROM listings)
SELECT seq, ticker, assetType FROM t
WHERE ticker IS NOT NULL AND CASE
    WHEN ends_with(u, '-P') OR ends_with(u, '-W') OR ends_with(u, '-U') OR ends_with(u, '-R')
         OR ends_with(u, '-WT') OR ends_with(u, '-UN') THEN false
    WHEN y IN ('etf', 'index', 'fund') THEN true
    WHEN y = 'mutual fund' THEN false
    WHEN u IN ('WPAU', 'VITU', 'TTOU', 'TSYU', 'TBAU', 'RMGU', 'PICU', 'OACU', 'MBDU', 'LTNU',
               'LCPU', 'JWSU', 'FTWU', 'FMGU', 'ETAU', 'DGCU', 'BNNR', 'BMYR') THEN false
    WHEN contains(u, '-W') OR contains(u, '-WS') OR contains(u, '-U') OR contains(u, '.U')
         OR contains(u, '/WS') OR contains(u, '/U') OR contains(u, '.WS') OR contains(u, '-R')
         OR contains(u, '.RT') OR contains(u, '.P') OR contains(u, '-CL')
         OR (contains(u, '-P-') AND NOT starts_with(u, 'P-')) THEN false
    WHEN length(u) > 4 AND (ends_with(u, 'U') OR ends_with(u, 'W') OR ends_with(u, 'R')) THEN false
    WHEN regexp_matches(u, '-[A-Z]$') OR ends_with(u, 'J') THEN false
    WHEN regexp_full_match(replace(replace(u, '-', ''), '.', ''), '[0-9]+') THEN false
    ELSE true END
