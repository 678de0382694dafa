SELECT DISTINCT ticker,
       CASE WHEN regexp_matches(ticker, '(-P[A-Z]?|-W|-U|-R)$') THEN 'orphaned_junk_pattern'
            ELSE 'orphaned_share_class' END AS reason
FROM stocks k
WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = k.ticker)
  AND (regexp_matches(ticker, '(-P[A-Z]?|-W|-U|-R)$')
       OR (length(ticker) > 4 AND regexp_matches(ticker, '[A-Z]$')))
