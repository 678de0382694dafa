SELECT trade_date,
       max(price_close) FILTER (WHERE ticker = 'XM') AS XM,
       max(price_close) FILTER (WHERE ticker = 'XT') AS XT,
       max(price_close) FILTER (WHERE ticker = 'XH') AS XH,
       max(price_close) FILTER (WHERE ticker = 'XE') AS XE,
       max(price_close) FILTER (WHERE ticker = 'XF') AS XF,
       max(price_close) FILTER (WHERE ticker = 'XI') AS XI
FROM ohlcv WHERE ticker IN ('XM', 'XT', 'XH', 'XE', 'XF', 'XI')
GROUP BY trade_date ORDER BY trade_date
