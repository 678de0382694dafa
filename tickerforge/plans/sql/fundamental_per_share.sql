WITH
{fundamentals_rows}
SELECT ticker, period_end_date, report_type,
       revenue / nullif(shares_outstanding, 0), ebit / nullif(shares_outstanding, 0),
       net_income / nullif(shares_outstanding, 0), (cfo - capex) / nullif(shares_outstanding, 0),
       cash_and_equiv / nullif(shares_outstanding, 0),
       (total_assets - total_liabilities) / nullif(shares_outstanding, 0)
FROM fundamentals
