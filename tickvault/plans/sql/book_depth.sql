-- Best ten levels per side of each symbol's latest snapshot.
WITH snap AS (SELECT symbol, update_id, min(captured_at) AS t FROM order_book GROUP BY 1, 2),
latest AS (SELECT symbol, update_id FROM snap QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY t DESC, update_id DESC) = 1),
lv AS (
  SELECT b.* FROM order_book b JOIN latest USING (symbol, update_id)
  QUALIFY row_number() OVER (PARTITION BY symbol, update_id, side, price ORDER BY captured_at DESC, id DESC) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, update_id, side
                               ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS rank
  FROM lv
)
SELECT symbol, update_id, side, rank::INTEGER AS rank, price, quantity, captured_at FROM r WHERE rank <= 10
