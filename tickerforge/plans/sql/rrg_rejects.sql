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
    SELECT ticker, trade_date, CASE WHEN NOT isnan(price_close) THEN price_close END AS price_close,
           (trade_date + to_days(CAST((5 - dayofweek(trade_date) + 7) % 7 AS INTEGER)))::DATE AS week_end
    FROM ohlcv
), wk AS (
    SELECT ticker, week_end, arg_max(price_close, trade_date) AS close
    FROM b WHERE price_close IS NOT NULL GROUP BY ticker, week_end
), who AS (
    SELECT watchlist, ticker FROM members UNION SELECT watchlist, benchmark FROM members
), bounds AS (
    SELECT w.watchlist, min(b.week_end) AS lo, max(b.week_end) AS hi
    FROM who w JOIN b ON b.ticker = w.ticker GROUP BY w.watchlist
), grid AS (
    SELECT watchlist, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_end FROM bounds
), panel AS (
    SELECT m.watchlist, m.ticker, g.week_end,
           100.0 * x.close / nullif(y.close, 0) AS rs
    FROM members m JOIN grid g ON g.watchlist = m.watchlist
    LEFT JOIN wk x ON x.ticker = m.ticker AND x.week_end = g.week_end
    LEFT JOIN wk y ON y.ticker = m.benchmark AND y.week_end = g.week_end
), ratio AS (
    SELECT *, CASE WHEN count(rs) OVER w = 14
                    AND stddev_pop(rs) OVER w > 1e-9 * greatest(abs(avg(rs) OVER w), 1)
                   THEN 100 + (rs - avg(rs) OVER w) / stddev_pop(rs) OVER w END AS rs_ratio
    FROM panel
    WINDOW w AS (PARTITION BY watchlist, ticker ORDER BY week_end ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), roc AS (
    SELECT *, 100 * (rs_ratio / nullif(nth_value(rs_ratio, 2) OVER (
                  PARTITION BY watchlist, ticker ORDER BY week_end
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) - 1) AS roc
    FROM ratio WHERE rs_ratio IS NOT NULL
), mom AS (
    SELECT *, CASE WHEN count(roc) OVER w = 14
                    AND stddev_pop(roc) OVER w > 1e-9 * greatest(abs(avg(roc) OVER w), 1)
                   THEN 101 + (roc - avg(roc) OVER w) / stddev_pop(roc) OVER w END AS rs_momentum
    FROM roc
    WINDOW w AS (PARTITION BY watchlist, ticker ORDER BY week_end ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), counts AS (
    SELECT m.watchlist, m.ticker,
           (SELECT count(*) FROM wk WHERE wk.ticker = m.ticker AND wk.close IS NOT NULL) AS n_close,
           (SELECT count(rs) FROM panel p WHERE p.watchlist = m.watchlist AND p.ticker = m.ticker) AS n_rs,
           (SELECT count(*) FROM roc r WHERE r.watchlist = m.watchlist AND r.ticker = m.ticker) AS n_ratio,
           (SELECT count(rs_momentum) FROM mom x WHERE x.watchlist = m.watchlist AND x.ticker = m.ticker) AS n_mom
    FROM members m
)
SELECT watchlist, ticker,
       CASE WHEN n_close < 56 THEN 'too_few_closes' WHEN n_rs = 0 THEN 'rs_all_null'
            WHEN n_ratio < 14 THEN 'too_few_ratios' WHEN n_mom = 0 THEN 'no_momentum' END AS reason
FROM counts
WHERE n_close < 56 OR n_rs = 0 OR n_ratio < 14 OR n_mom = 0
