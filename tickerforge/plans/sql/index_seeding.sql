SELECT ticker, CASE WHEN name IS NOT NULL THEN trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) END, exchange, 'index',
       0::SMALLINT, 1::SMALLINT, DATE '2025-01-02'
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn
      FROM listings WHERE lower(assetType) = 'index' AND ticker IS NOT NULL) l
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = l.ticker)
