-- Quantity imbalance of the top five distinct levels per side of every snapshot.
WITH lv AS (
  SELECT * FROM order_book
  QUALIFY row_number() OVER (PARTITION BY symbol, update_id, side, price ORDER BY captured_at DESC, id DESC) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, update_id, side
                               ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS level
  FROM lv
), s AS (
  SELECT symbol, update_id,
         sum(quantity) FILTER (WHERE side = 'bid') AS bid_qty,
         sum(quantity) FILTER (WHERE side = 'ask') AS ask_qty,
         count(*) FILTER (WHERE side = 'bid') AS nb, count(*) FILTER (WHERE side = 'ask') AS na
  FROM r WHERE level <= 5 GROUP BY symbol, update_id
)
SELECT symbol, update_id, bid_qty, ask_qty,
       CASE WHEN bid_qty + ask_qty <> 0 THEN (bid_qty - ask_qty) / (bid_qty + ask_qty) END AS imbalance
FROM s WHERE nb > 0 AND na > 0
