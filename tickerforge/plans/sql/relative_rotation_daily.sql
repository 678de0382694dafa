WITH c AS (SELECT DISTINCT * FROM sheet_cells WHERE starts_with(workbook, 'watchlists_')),
h AS (
    SELECT workbook, sheet,
           min(col_no) FILTER (WHERE upper(value) = 'TICKER') AS tcol,
           min(col_no) FILTER (WHERE upper(value) = 'SHOW') AS scol
    FROM c WHERE row_no = 1 GROUP BY workbook, sheet
), members AS (
    SELECT DISTINCT t.sheet AS watchlist, t.value AS ticker,
           CASE t.sheet WHEN 'tech' THEN 'XT' WHEN 'health' THEN 'XH' WHEN 'energy' THEN 'XE'
                        WHEN 'financials' THEN 'XF' WHEN 'industrials' THEN 'XI' ELSE 'XM' END AS benchmark
    FROM c t JOIN h ON h.workbook = t.workbook AND h.sheet = t.sheet AND t.col_no = h.tcol
    WHERE t.row_no > 1 AND h.scol IS NOT NULL
      AND EXISTS (SELECT 1 FROM c s WHERE s.workbook = t.workbook AND s.sheet = t.sheet
                  AND s.row_no = t.row_no AND s.col_no = h.scol)
), b AS (
    SELECT ticker, trade_date, CASE WHEN NOT isnan(price_close) THEN price_close END AS price_close
    FROM ohlcv
), who AS (
    SELECT watchlist, ticker FROM members UNION SELECT watchlist, benchmark FROM members
), grid AS (
    SELECT DISTINCT w.watchlist, b.trade_date FROM who w JOIN b ON b.ticker = w.ticker
), panel AS (
    SELECT m.watchlist, m.ticker, g.trade_date,
           100.0 * x.price_close / nullif(y.price_close, 0) AS rs
    FROM members m JOIN grid g ON g.watchlist = m.watchlist
    LEFT JOIN b x ON x.ticker = m.ticker AND x.trade_date = g.trade_date
    LEFT JOIN b y ON y.ticker = m.benchmark AND y.trade_date = g.trade_date
), ratio AS (
    SELECT *, CASE WHEN count(rs) OVER w = 70
                    AND stddev_pop(rs) OVER w > 1e-9 * greatest(abs(avg(rs) OVER w), 1)
                   THEN 100 + (rs - avg(rs) OVER w) / stddev_pop(rs) OVER w END AS rs_ratio
    FROM panel
    WINDOW w AS (PARTITION BY watchlist, ticker ORDER BY trade_date ROWS BETWEEN 69 PRECEDING AND CURRENT ROW)
), roc AS (
    SELECT *, 100 * (rs_ratio / nullif(nth_value(rs_ratio, 2) OVER (
                  PARTITION BY watchlist, ticker ORDER BY trade_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) - 1) AS roc
    FROM ratio WHERE rs_ratio IS NOT NULL
), mom AS (
    SELECT *, CASE WHEN count(roc) OVER w = 70
                    AND stddev_pop(roc) OVER w > 1e-9 * greatest(abs(avg(roc) OVER w), 1)
                   THEN 101 + (roc - avg(roc) OVER w) / stddev_pop(roc) OVER w END AS rs_momentum
    FROM roc
    WINDOW w AS (PARTITION BY watchlist, ticker ORDER BY trade_date ROWS BETWEEN 69 PRECEDING AND CURRENT ROW)
)
SELECT watchlist, ticker, trade_date, rs_ratio, rs_momentum,
       CASE WHEN round(rs_ratio, 10) > 100 AND round(rs_momentum, 10) > 100 THEN 'Leading'
            WHEN round(rs_ratio, 10) > 100 AND round(rs_momentum, 10) < 100 THEN 'Weakening'
            WHEN round(rs_ratio, 10) < 100 AND round(rs_momentum, 10) < 100 THEN 'Lagging'
            WHEN round(rs_ratio, 10) < 100 AND round(rs_momentum, 10) > 100 THEN 'Improving' END AS quadrant
FROM mom WHERE rs_momentum IS NOT NULL
