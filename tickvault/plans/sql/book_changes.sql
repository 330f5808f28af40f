-- Per snapshot, levels added, removed, resized and unchanged against the symbol's previous snapshot.
WITH snap AS (SELECT symbol, update_id, min(captured_at) AS t FROM order_book GROUP BY 1, 2),
pairs AS (
  SELECT symbol, update_id, lag(update_id) OVER (PARTITION BY symbol ORDER BY t, update_id) AS prev_update_id FROM snap
  QUALIFY prev_update_id IS NOT NULL
),
lv AS (
  SELECT symbol, update_id, side, price, quantity FROM order_book
  QUALIFY row_number() OVER (PARTITION BY symbol, update_id, side, price ORDER BY captured_at DESC, id DESC) = 1
),
cur AS (SELECT p.symbol, p.update_id, p.prev_update_id, l.side, l.price, l.quantity FROM pairs p JOIN lv l USING (symbol, update_id)),
prv AS (SELECT p.symbol, p.update_id, p.prev_update_id, l.side, l.price, l.quantity FROM pairs p JOIN lv l ON l.symbol = p.symbol AND l.update_id = p.prev_update_id),
j AS (
  SELECT coalesce(c.symbol, v.symbol) AS symbol, coalesce(c.update_id, v.update_id) AS update_id,
         coalesce(c.prev_update_id, v.prev_update_id) AS prev_update_id,
         CASE WHEN v.quantity IS NULL AND c.quantity IS NOT NULL THEN 'added'
              WHEN c.quantity IS NULL AND v.quantity IS NOT NULL THEN 'removed'
              WHEN c.quantity <> v.quantity THEN 'resized' ELSE 'unchanged' END AS kind
  FROM cur c FULL OUTER JOIN prv v
    ON c.symbol = v.symbol AND c.update_id = v.update_id AND c.side = v.side AND c.price = v.price
)
SELECT symbol, update_id, prev_update_id,
       count(*) FILTER (WHERE kind = 'added') AS added, count(*) FILTER (WHERE kind = 'removed') AS removed,
       count(*) FILTER (WHERE kind = 'resized') AS resized, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM j GROUP BY 1, 2, 3
