-- Undeclared image fields per topic, counted in distinct messages.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS txt
  FROM change_messages WHERE value IS NOT NULL
), c AS (SELECT * FROM m WHERE coalesce(json_type(txt) = 'OBJECT', false)),
decl(tbl, field, typ) AS (VALUES
  ('recent_trades', 'id', 'bigint'), ('recent_trades', 'symbol', 'string'), ('recent_trades', 'trade_id', 'bigint'),
  ('recent_trades', 'price', 'double'), ('recent_trades', 'qty', 'double'), ('recent_trades', 'time', 'bigint'),
  ('order_book', 'id', 'bigint'), ('order_book', 'update_id', 'bigint'), ('order_book', 'symbol', 'string'),
  ('order_book', 'side', 'string'), ('order_book', 'price', 'double'), ('order_book', 'quantity', 'double'),
  ('order_book', 'captured_at', 'bigint'),
  ('klines', 'id', 'bigint'), ('klines', 'symbol', 'string'), ('klines', 'open_time', 'bigint'),
  ('klines', 'open_price', 'double'), ('klines', 'high_price', 'double'), ('klines', 'low_price', 'double'),
  ('klines', 'close_price', 'double'), ('klines', 'volume', 'double'), ('klines', 'close_time', 'bigint'),
  ('klines', 'num_trades', 'int'),
  ('daily_ticker', 'id', 'bigint'), ('daily_ticker', 'symbol', 'string'), ('daily_ticker', 'open_price', 'double'),
  ('daily_ticker', 'high_price', 'double'), ('daily_ticker', 'low_price', 'double'), ('daily_ticker', 'last_price', 'string'),
  ('daily_ticker', 'volume', 'double'), ('daily_ticker', 'quote_volume', 'string'), ('daily_ticker', 'open_time', 'bigint'),
  ('daily_ticker', 'close_time', 'bigint'), ('daily_ticker', 'first_id', 'bigint'), ('daily_ticker', 'last_id', 'bigint'),
  ('daily_ticker', 'count', 'bigint'),
  ('latest_prices', 'id', 'bigint'), ('latest_prices', 'symbol', 'string'), ('latest_prices', 'price', 'string'),
  ('latest_prices', 'time', 'bigint')),
k AS (
  SELECT DISTINCT c.topic, c.partition, c."offset", u.k AS field
  FROM c, (VALUES ('before'), ('after')) i(img),
       unnest(CASE WHEN json_type(c.txt, '$.' || img) = 'OBJECT'
                   THEN json_keys(json_extract(c.txt, '$.' || img)) ELSE []::VARCHAR[] END) u(k)
)
SELECT topic, field, count(*) AS messages FROM k
WHERE NOT EXISTS (SELECT 1 FROM decl d WHERE d.tbl = split_part(k.topic, '.', -1) AND d.field = k.field)
GROUP BY topic, field
