WITH c AS (SELECT DISTINCT * FROM sheet_cells WHERE starts_with(workbook, 'watchlists_')),
h AS (
    SELECT workbook, sheet,
           min(col_no) FILTER (WHERE upper(value) = 'TICKER') AS tcol,
           min(col_no) FILTER (WHERE upper(value) = 'SHOW') AS scol
    FROM c WHERE row_no = 1 GROUP BY workbook, sheet
), req AS (
    SELECT DISTINCT t.value AS ticker
    FROM c t JOIN h ON h.workbook = t.workbook AND h.sheet = t.sheet AND t.col_no = h.tcol
    WHERE t.row_no > 1 AND h.scol IS NOT NULL
      AND EXISTS (SELECT 1 FROM c s WHERE s.workbook = t.workbook AND s.sheet = t.sheet
                  AND s.row_no = t.row_no AND s.col_no = h.scol)
    UNION SELECT unnest(['XM', 'XT', 'XH', 'XE', 'XF', 'XI'])
)
SELECT r.ticker, count(o.ticker) AS daily_rows,
       count(DISTINCT CASE WHEN o.price_close IS NOT NULL
             THEN (o.trade_date + to_days(CAST((5 - dayofweek(o.trade_date) + 7) % 7 AS INTEGER)))::DATE END),
       count(o.ticker) > 0
FROM req r LEFT JOIN ohlcv o ON o.ticker = r.ticker GROUP BY r.ticker
