-- Snapshots whose best bid is at or above their best ask.
WITH s AS (
  SELECT symbol, update_id, min(captured_at) AS captured_at,
         max(price) FILTER (WHERE side = 'bid') AS best_bid,
         min(price) FILTER (WHERE side = 'ask') AS best_ask
  FROM order_book GROUP BY symbol, update_id
)
SELECT symbol, update_id, best_bid, best_ask, captured_at FROM s WHERE best_bid >= best_ask
