WITH m AS ({relative_rotation_body}),
r AS (
    SELECT *, row_number() OVER (PARTITION BY watchlist, ticker ORDER BY week_end DESC) AS position
    FROM m WHERE week_end <= DATE '2024-12-27'
)
SELECT watchlist, ticker, week_end, position::INTEGER, rs_ratio, rs_momentum,
       first_value(quadrant) OVER (PARTITION BY watchlist, ticker ORDER BY week_end DESC) AS head_quadrant
FROM r WHERE position <= 10
