-- Each symbol's last trade, its change and volume over the last 24 hours, and its latest book.
WITH t AS (
  SELECT * FROM (SELECT symbol, trade_id, price, qty, time FROM recent_trades
                 QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1)
  WHERE price IS NOT NULL AND qty IS NOT NULL
), recent AS (
  SELECT symbol, sum(qty) AS volume, first(price ORDER BY time, trade_id) AS first_price
  FROM t WHERE time > (SELECT max(time) FROM t) - INTERVAL 24 HOUR GROUP BY symbol
), last AS (
  SELECT symbol, last(price ORDER BY time, trade_id) AS last_price, max(time) AS last_time FROM t GROUP BY symbol
), book AS (
  SELECT symbol, max(price) FILTER (side = 'bid') AS best_bid, min(price) FILTER (side = 'ask') AS best_ask
  FROM order_book GROUP BY symbol, update_id
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY min(captured_at) DESC, update_id DESC) = 1
)
SELECT symbol, last_price, last_time::TIMESTAMP AS last_time,
       CASE WHEN first_price <> 0 THEN (last_price / first_price - 1) * 100 END AS change_pct,
       coalesce(volume, 0) AS volume, best_bid, best_ask
FROM last LEFT JOIN recent USING (symbol) LEFT JOIN book USING (symbol)
