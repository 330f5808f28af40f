-- Best bid, best ask, mid, spread and spread in basis points per snapshot with both sides.
WITH s AS (
  SELECT symbol, update_id, min(captured_at) AS captured_at,
         max(price) FILTER (WHERE side = 'bid') AS best_bid,
         min(price) FILTER (WHERE side = 'ask') AS best_ask
  FROM order_book GROUP BY symbol, update_id
)
SELECT symbol, update_id, captured_at, best_bid, best_ask, (best_bid + best_ask) / 2 AS mid,
       best_ask - best_bid AS spread,
       CASE WHEN (best_bid + best_ask) / 2 <> 0 THEN (best_ask - best_bid) / ((best_bid + best_ask) / 2) * 10000 END AS spread_bps
FROM s WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
