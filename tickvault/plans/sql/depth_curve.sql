-- Cumulative quantity and notional by level, outward from the best price.
WITH lv AS (
  SELECT * FROM order_book
  QUALIFY row_number() OVER (PARTITION BY symbol, update_id, side, price ORDER BY captured_at DESC, id DESC) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, update_id, side
                               ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS level
  FROM lv
)
SELECT symbol, update_id, side, level::INTEGER AS level, price, quantity,
       sum(quantity) OVER w AS cum_quantity, sum(price * quantity) OVER w AS cum_notional
FROM r
WINDOW w AS (PARTITION BY symbol, update_id, side ORDER BY level ROWS UNBOUNDED PRECEDING)
