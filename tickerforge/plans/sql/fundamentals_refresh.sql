WITH
{fundamentals_rows}
SELECT * FROM fundamentals
