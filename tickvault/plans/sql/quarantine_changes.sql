-- Unusable change messages, once each, with the first reason that applies.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value,
         decode(value) AS raw, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS txt
  FROM change_messages
), c AS (
  SELECT *, value IS NOT NULL AND coalesce(json_type(txt) = 'OBJECT', false) AS obj FROM m
), decl(tbl, field, typ) AS (VALUES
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
f AS (
  SELECT c.topic, c.partition, c."offset", split_part(c.topic, '.', -1) AS tbl, img, k AS field,
         json_type(c.txt, '$.' || img || '."' || k || '"') AS jt,
         json_extract_string(c.txt, '$.' || img || '."' || k || '"') AS txt
  FROM c, (VALUES ('before'), ('after')) i(img),
       unnest(CASE WHEN c.obj AND json_type(c.txt, '$.' || img) = 'OBJECT'
                   THEN json_keys(json_extract(c.txt, '$.' || img)) ELSE []::VARCHAR[] END) u(k)
), bad AS (
  SELECT DISTINCT f.topic, f.partition, f."offset" FROM f JOIN decl d ON d.tbl = f.tbl AND d.field = f.field
  WHERE NOT coalesce(CASE d.typ
      WHEN 'string' THEN f.jt IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
      WHEN 'double' THEN f.jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      WHEN 'bigint' THEN f.jt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(f.txt AS BIGINT) IS NOT NULL
      WHEN 'int' THEN f.jt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(f.txt AS BIGINT) BETWEEN -2147483648 AND 2147483647
    END OR f.jt = 'NULL', false)
), r AS (
  SELECT c.topic, c.partition, c."offset", c.raw AS value,
         CASE WHEN c.value IS NULL THEN 'tombstone'
              WHEN NOT c.obj THEN 'malformed'
              WHEN json_type(c.txt, '$.op') IS NULL OR json_type(c.txt, '$.op') = 'NULL' THEN 'no_op'
              WHEN b.topic IS NOT NULL THEN 'mistyped' END AS reason
  FROM c LEFT JOIN bad b USING (topic, partition, "offset")
)
SELECT topic, partition, "offset", reason, value FROM r WHERE reason IS NOT NULL
