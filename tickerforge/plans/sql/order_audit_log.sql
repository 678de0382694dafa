WITH t AS ({order_preparation_body})
SELECT workbook, sheet, col_no, kind,
       '[2025-01-02 09:30:00] ClientID=? | ' || side || ' ' || CAST(quantity AS VARCHAR) || ' ' || ticker
       || ' Type=' || CASE order_type WHEN 'MKT' THEN 'marketEqOrder' WHEN 'LMT' THEN 'limitEqOrder'
                                      WHEN 'STP' THEN 'stopEqOrder' ELSE 'trailStopEqOrder' END
       || CASE WHEN order_type = 'LMT' AND limit_price IS NOT NULL THEN ' @ ' || CAST(limit_price AS VARCHAR)
               WHEN order_type IN ('STP', 'TRAIL') AND stop_price IS NOT NULL
                    THEN ' @ ' || CAST(stop_price AS VARCHAR)
               ELSE '' END
       || ' | Trail%=' || CASE WHEN order_type IN ('STP', 'TRAIL') AND trail_percent IS NOT NULL
                              THEN CAST(trail_percent AS VARCHAR) ELSE 'None' END
       || ' TrailStop=' || CASE WHEN order_type IN ('STP', 'TRAIL') AND stop_price IS NOT NULL
                               THEN CAST(stop_price AS VARCHAR) ELSE 'None' END AS line
FROM t
