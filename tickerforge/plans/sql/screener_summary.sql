WITH w AS ({screener_winners_body})
SELECT count(*) AS winners, avg(rs_percentile), median(current_price), avg(revenue_cagr_3y * 100),
       sum(market_cap) / 1e9
FROM w
