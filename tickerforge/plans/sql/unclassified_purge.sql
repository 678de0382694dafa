SELECT DISTINCT k.ticker, EXISTS (SELECT 1 FROM symbols s WHERE s.ticker = k.ticker) AS in_symbols
FROM stocks k WHERE k.industry IS NULL OR trim(k.industry, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = ''
