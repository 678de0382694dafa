WITH w AS ({screener_winners_body})
SELECT sector, count(*) AS n FROM w WHERE sector IS NOT NULL GROUP BY sector
