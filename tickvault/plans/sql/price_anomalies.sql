-- Trades whose robust score against their 30-minute bucket's median exceeds 6.
WITH t AS (
  SELECT symbol, trade_id, time, price, epoch_us(time) - (epoch_us(time) % 1800000000) AS b
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), p AS (SELECT * FROM t WHERE price IS NOT NULL),
m AS (SELECT symbol, b, median(price) AS median FROM p GROUP BY symbol, b),
d AS (SELECT p.*, m.median, abs(p.price - m.median) AS dev FROM p JOIN m USING (symbol, b)),
mad AS (SELECT symbol, b, median(dev) AS mad FROM d GROUP BY symbol, b)
SELECT symbol, trade_id, time, price, median, dev / (1.4826 * mad) AS score
FROM d JOIN mad USING (symbol, b)
WHERE mad <> 0 AND dev / (1.4826 * mad) > 6
