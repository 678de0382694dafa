WITH kept AS ({common_stock_filter_body}),
l AS (
    SELECT l.*, CASE WHEN l.isActive = false THEN 0 ELSE 1 END AS act,
           CASE WHEN regexp_full_match(l.endDate, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(l.endDate, '%Y-%m-%d')::DATE END AS ed
    FROM listings l
    WHERE (l.exchange IN ('NYSE', 'NASDAQ', 'NYSE ARCA', 'BATS') OR lower(l.assetType) = 'index')
      AND l.seq IN (SELECT seq FROM kept)
), alive AS (
    SELECT * FROM l WHERE act = 1 OR ed >= DATE '2015-01-01'
)
SELECT ticker,
       CASE WHEN name IS NOT NULL THEN trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) END AS company_name,
       exchange, lower(assetType) AS asset_type,
       CASE WHEN regexp_full_match(startDate, '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(startDate, '%Y-%m-%d')::DATE END AS start_date,
       CASE WHEN act = 1 THEN NULL ELSE ed END AS end_date, act::SMALLINT AS is_active,
       CASE WHEN lower(assetType) = 'etf' THEN 1 ELSE 0 END::SMALLINT AS is_etf
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn FROM alive)
WHERE rn = 1
