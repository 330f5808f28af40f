-- Exact notional by quote asset and UTC day, with subtotals and a grand total.
WITH t AS (
  SELECT symbol, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), j AS (
  SELECT s.quote_asset, make_timestamp(us - (us % 86400000000))::DATE AS day, price, qty
  FROM t JOIN symbols s USING (symbol) WHERE price IS NOT NULL AND qty IS NOT NULL
)
SELECT CASE grouping(quote_asset, day) WHEN 0 THEN 'quote_day' WHEN 1 THEN 'quote' ELSE 'all' END AS grouping,
       quote_asset, day,
       sum(price::DECIMAL(18, 9) * qty::DECIMAL(18, 9))::DOUBLE AS notional,
       count(*) AS trades
FROM j GROUP BY ROLLUP (quote_asset, day)
