-- Polled prices that lie more than two percent (in logarithms) above the lowest or
-- below the highest price of their symbol within the hour before them.
WITH w AS (
  SELECT id, symbol, time, price, min(price) OVER hour AS low, max(price) OVER hour AS high
  FROM latest_prices WHERE price > 0 AND NOT isnan(price)
  WINDOW hour AS (PARTITION BY symbol ORDER BY time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
)
SELECT id, 'up' AS direction, symbol, time, price, low AS from_price, ln(price / low) AS log_change
FROM w WHERE ln(price / low) > 0.02
UNION ALL
SELECT id, 'down', symbol, time, price, high, ln(price / high) FROM w WHERE ln(high / price) > 0.02
