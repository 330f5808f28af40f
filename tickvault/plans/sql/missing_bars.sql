-- Grid bars first + k * 30 min before each symbol's last bar that no poll returned.
WITH p AS (SELECT DISTINCT symbol, epoch_us(open_time) AS t FROM klines),
s AS (SELECT symbol, min(t) AS first, max(t) AS last FROM p GROUP BY symbol),
g AS (SELECT symbol, unnest(range(first, last, 1800000000)) AS t FROM s)
SELECT symbol, make_timestamp(t) AS open_time FROM g
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.symbol = g.symbol AND p.t = g.t)
