WITH c AS (SELECT DISTINCT * FROM sheet_cells WHERE starts_with(workbook, 'watchlists_')),
h AS (
    SELECT workbook, sheet,
           min(col_no) FILTER (WHERE upper(value) = 'TICKER') AS tcol,
           min(col_no) FILTER (WHERE upper(value) = 'SHOW') AS scol
    FROM c WHERE row_no = 1 GROUP BY workbook, sheet
), wl AS (
    SELECT DISTINCT t.sheet AS watchlist, t.value AS ticker
    FROM c t JOIN h ON h.workbook = t.workbook AND h.sheet = t.sheet AND t.col_no = h.tcol
    WHERE t.row_no > 1 AND h.scol IS NOT NULL
      AND EXISTS (SELECT 1 FROM c s WHERE s.workbook = t.workbook AND s.sheet = t.sheet
                  AND s.row_no = t.row_no AND s.col_no = h.scol)
), m AS (
    SELECT watchlist, ticker,
           CASE watchlist WHEN 'tech' THEN 'XT' WHEN 'health' THEN 'XH' WHEN 'energy' THEN 'XE'
                          WHEN 'financials' THEN 'XF' WHEN 'industrials' THEN 'XI' ELSE 'XM' END AS benchmark
    FROM wl
)
SELECT m.watchlist, m.ticker, o.trade_date, 100.0 * o.price_close / nullif(b.price_close, 0) AS rs
FROM m JOIN ohlcv o ON o.ticker = m.ticker
JOIN ohlcv b ON b.ticker = m.benchmark AND b.trade_date = o.trade_date
