WITH c AS (
    SELECT DISTINCT * FROM sheet_cells
    WHERE starts_with(workbook, 'order_plan_') AND col_no BETWEEN 2 AND 8
), p AS (
    SELECT workbook, sheet, col_no,
           max(value) FILTER (WHERE row_no = 5) AS ticker,
           max(value) FILTER (WHERE row_no = 6) AS price,
           max(value) FILTER (WHERE row_no = 15) AS shares,
           max(value) FILTER (WHERE row_no = 16) AS limit_price,
           max(value) FILTER (WHERE row_no = 23) AS stop_price,
           max(value) FILTER (WHERE row_no = 26) AS trail_percent
    FROM c GROUP BY ALL
)
SELECT workbook, sheet, col_no, ticker,
       TRY_CAST(replace(trim(price), ',', '') AS DOUBLE) AS price,
       TRY_CAST(replace(trim(shares), ',', '') AS DOUBLE) AS shares,
       TRY_CAST(replace(trim(limit_price), ',', '') AS DOUBLE) AS limit_price,
       TRY_CAST(replace(trim(stop_price), ',', '') AS DOUBLE) AS stop_price,
       TRY_CAST(replace(trim(trail_percent), ',', '') AS DOUBLE) AS trail_percent
FROM p WHERE ticker IS NOT NULL AND trim(ticker, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> ''
