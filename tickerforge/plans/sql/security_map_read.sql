SELECT security, ticker FROM (
    SELECT security, trim(ticker) AS ticker,
           row_number() OVER (PARTITION BY security ORDER BY line_no DESC) AS rn
    FROM security_map WHERE ticker IS NOT NULL AND trim(ticker) <> '')
WHERE rn = 1
