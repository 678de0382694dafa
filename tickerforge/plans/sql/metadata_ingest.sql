SELECT seq, ticker, source,
       CASE WHEN source = 'quote' THEN CASE WHEN longName IS NULL OR longName = '' THEN shortName ELSE longName END END,
       CASE WHEN source = 'quote' THEN CASE WHEN quoteType = 'ETF' THEN 1 ELSE 0 END END::SMALLINT,
       CASE WHEN source = 'quote' THEN industry ELSE profile[1].industry END,
       CASE WHEN source = 'quote' THEN sector ELSE profile[1].sector END,
       CASE WHEN source = 'quote' THEN exchange END
FROM company_meta
WHERE (source = 'quote' AND NOT (longName IS NULL AND shortName IS NULL AND quoteType IS NULL
                                 AND industry IS NULL AND sector IS NULL AND exchange IS NULL))
   OR (source = 'profile' AND profile IS NOT NULL AND len(profile) > 0)
