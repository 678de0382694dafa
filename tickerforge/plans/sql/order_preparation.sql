WITH plans AS ({order_plan_records_body}),
p AS (
    SELECT workbook, sheet, col_no, ticker, price, limit_price, stop_price, trail_percent,
           CAST(trunc(shares) AS BIGINT) AS quantity,
           coalesce(trail_percent, 0) AS tp, coalesce(stop_price, 0) AS sp
    FROM plans WHERE shares IS NOT NULL AND NOT isnan(shares) AND trunc(shares) >= 1
)
SELECT workbook, sheet, col_no, 'entry' AS kind, ticker, 'BUY' AS side, quantity,
       CASE WHEN limit_price IS NOT NULL THEN 'LMT' ELSE 'MKT' END AS order_type,
       limit_price, NULL::DOUBLE AS stop_price, NULL::DOUBLE AS trail_percent
FROM p
UNION ALL
SELECT workbook, sheet, col_no, 'stop', ticker, 'SELL', quantity,
       CASE WHEN tp > 0 THEN 'TRAIL' ELSE 'STP' END, NULL::DOUBLE,
       CASE WHEN sp > 0 THEN sp END, CASE WHEN tp > 0 THEN tp END
FROM p WHERE tp >= 0 AND sp >= 0 AND (tp > 0 OR sp > 0)
