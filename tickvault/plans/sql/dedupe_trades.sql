-- First load (smallest id) of every (symbol, trade_id), with its number of loads.
SELECT id, symbol, trade_id, price, qty, time, copies
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) AS rn,
             count(*) OVER (PARTITION BY symbol, trade_id) AS copies
      FROM recent_trades)
WHERE rn = 1
