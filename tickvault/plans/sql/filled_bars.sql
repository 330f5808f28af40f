-- Gap-free 30-minute series: missing grid bars become flat zero-volume bars at the latest earlier close.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1),
s AS (SELECT symbol, min(epoch_us(open_time)) AS first, max(epoch_us(open_time)) AS last FROM f GROUP BY symbol),
g AS (SELECT symbol, make_timestamp(unnest(range(first, last + 1, 1800000000))) AS open_time FROM s),
a AS (
  SELECT coalesce(f.symbol, g.symbol) AS symbol, coalesce(f.open_time, g.open_time) AS open_time,
         f.open_price, f.high_price, f.low_price, f.close_price, f.volume, f.close_time, f.num_trades,
         f.symbol IS NULL AS filled
  FROM g FULL OUTER JOIN f ON f.symbol = g.symbol AND f.open_time = g.open_time
), c AS (
  SELECT *, (SELECT x.close_price FROM f x WHERE x.symbol = a.symbol AND x.open_time < a.open_time
             ORDER BY x.open_time DESC LIMIT 1) AS prev_close FROM a
)
SELECT symbol, open_time,
       CASE WHEN filled THEN prev_close ELSE open_price END AS open_price,
       CASE WHEN filled THEN prev_close ELSE high_price END AS high_price,
       CASE WHEN filled THEN prev_close ELSE low_price END AS low_price,
       CASE WHEN filled THEN prev_close ELSE close_price END AS close_price,
       CASE WHEN filled THEN 0.0 ELSE volume END AS volume,
       CASE WHEN filled THEN make_timestamp(epoch_us(open_time) + 1800000000 - 1000) ELSE close_time END AS close_time,
       CASE WHEN filled THEN 0 ELSE num_trades END AS num_trades,
       filled
FROM c
