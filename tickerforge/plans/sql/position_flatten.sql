SELECT account, contract.symbol, contract.exchange, contract.conId, position,
       round_even(avgCost * 100, 0) / 100 AS avg_cost
FROM positions
