-- Polling regularity and staleness of each symbol's last price at 2026-03-09 00:00 UTC.
WITH p AS (SELECT DISTINCT symbol, time FROM latest_prices WHERE time <= TIMESTAMPTZ '2026-03-09 00:00:00+00'),
g AS (SELECT symbol, time, epoch_us(lead(time) OVER (PARTITION BY symbol ORDER BY time)) - epoch_us(time) AS gap FROM p)
SELECT symbol, count(*) AS polls, min(time) AS first_time, max(time) AS last_time,
       max(gap) / 1e6 AS max_gap_s,
       (epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us(max(time))) / 1e6 AS age_s
FROM g GROUP BY symbol
