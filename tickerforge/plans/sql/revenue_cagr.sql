WITH
{fundamentals_rows},
fy AS (
    SELECT ticker, revenue, row_number() OVER (PARTITION BY ticker ORDER BY period_end_date DESC) AS rn
    FROM fundamentals WHERE report_type = 'FY' AND revenue > 0
)
SELECT ticker,
       CASE WHEN count(*) >= 4 THEN pow(max(revenue) FILTER (WHERE rn = 1) / max(revenue) FILTER (WHERE rn = 4), 1.0 / 3) - 1 END AS cagr_3y
FROM fy GROUP BY ticker
