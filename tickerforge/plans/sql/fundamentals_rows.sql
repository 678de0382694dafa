-- Fundamentals rows from landed statements (DuckDB dialect): per kind the
-- largest-seq row of each (symbol, date, period), kept when all three kinds
-- are present.  Used as a common table expression by the other files.
latest_statement AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY statement, symbol, date, period ORDER BY seq DESC) AS rn
        FROM statements)
    WHERE rn = 1
),
fundamentals AS (
    SELECT i.symbol AS ticker,
           CASE WHEN regexp_full_match(i.date, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(i.date, '%Y-%m-%d')::DATE END AS period_end_date,
           CASE WHEN regexp_full_match(i.fillingDate, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(i.fillingDate, '%Y-%m-%d')::DATE END AS filing_date,
           i.period AS report_type,
           i.revenue, i.operatingIncome AS ebit, i.netIncome AS net_income,
           b.totalAssets AS total_assets, b.totalLiabilities AS total_liabilities,
           b.totalEquity AS equity, b.retainedEarnings AS retained_earnings,
           b.totalCurrentAssets AS current_assets,
           b.totalCurrentLiabilities AS current_liabilities,
           b.totalDebt AS total_debt, b.cashAndCashEquivalents AS cash_and_equiv,
           c.netCashProvidedByOperatingActivities AS cfo,
           c.netCashUsedForInvestingActivites AS cfi,
           c.netCashUsedProvidedByFinancingActivities AS cff,
           abs(coalesce(c.capitalExpenditure, 0)) AS capex,
           i.weightedAverageShsOutDil AS shares_outstanding
    FROM latest_statement i
    JOIN latest_statement b
      ON b.statement = 'balance' AND b.symbol = i.symbol AND b.date = i.date AND b.period = i.period
    JOIN latest_statement c
      ON c.statement = 'cashflow' AND c.symbol = i.symbol AND c.date = i.date AND c.period = i.period
    WHERE i.statement = 'income'
)
