-- Daily traded quantity per 100-tick price bucket, bucket index exact on decimal forms.
WITH t AS (
  SELECT symbol, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), j AS (
  SELECT t.symbol, make_timestamp(us - (us % 86400000000))::DATE AS day, qty,
         (price::VARCHAR)::DECIMAL(38, 18) AS p,
         ((s.tick_size::VARCHAR)::DECIMAL(38, 18) * 100) AS w
  FROM t JOIN symbols s USING (symbol) WHERE price IS NOT NULL AND qty IS NOT NULL
), b AS (
  SELECT *, (replace(p::VARCHAR, '.', '')::HUGEINT // replace(w::VARCHAR, '.', '')::HUGEINT) AS idx FROM j
)
SELECT symbol, day, (idx * w)::DOUBLE AS bucket_low, sum(qty) AS volume, count(*) AS trades
FROM b GROUP BY symbol, day, idx, w
