-- Daily snapshot count, mean spread (bps) and mean top-five depth per symbol.
WITH s AS (
  SELECT symbol, update_id, min(captured_at) AS captured_at,
         max(price) FILTER (WHERE side = 'bid') AS best_bid,
         min(price) FILTER (WHERE side = 'ask') AS best_ask
  FROM order_book GROUP BY symbol, update_id
), sp AS (
  SELECT symbol, update_id, captured_at,
         CASE WHEN (best_bid + best_ask) / 2 <> 0 THEN (best_ask - best_bid) / ((best_bid + best_ask) / 2) * 10000 END AS spread_bps
  FROM s WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
), lv AS (
  SELECT * FROM order_book
  QUALIFY row_number() OVER (PARTITION BY symbol, update_id, side, price ORDER BY captured_at DESC, id DESC) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, update_id, side
                               ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS level
  FROM lv
), im AS (
  SELECT symbol, update_id, sum(quantity) FILTER (WHERE side = 'bid') AS bid_qty,
         sum(quantity) FILTER (WHERE side = 'ask') AS ask_qty,
         count(*) FILTER (WHERE side = 'bid') AS nb, count(*) FILTER (WHERE side = 'ask') AS na
  FROM r WHERE level <= 5 GROUP BY symbol, update_id
)
SELECT sp.symbol, make_timestamp(epoch_us(captured_at) - epoch_us(captured_at) % 86400000000)::DATE AS day,
       count(*) AS snapshots, avg(spread_bps) AS mean_spread_bps, avg(bid_qty + ask_qty) AS mean_depth
FROM sp JOIN im USING (symbol, update_id) WHERE nb > 0 AND na > 0
GROUP BY 1, 2
