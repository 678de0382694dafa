SELECT ticker, trade_date, price_close FROM ohlcv
WHERE (trade_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31' AND dayofweek(trade_date) IN (0, 6))
   OR trade_date IN (DATE '2019-01-01', DATE '2020-01-01', DATE '2021-01-01',
                     DATE '2022-12-26', DATE '2023-12-25', DATE '2024-12-25')
