SELECT account, contract.conId AS con_id, contract.symbol AS ticker, 'SELL' AS side, 'MKT' AS order_type,
       CAST(trunc(position) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM positions)
WHERE position > 0 AND trunc(position) >= 1
