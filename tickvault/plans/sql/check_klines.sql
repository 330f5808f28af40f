-- One row per loaded bar and broken candlestick rule.
WITH r AS (
  SELECT id, symbol, open_time, unnest([
    CASE WHEN high_price < greatest(open_price, close_price) THEN 'high_below_body' END,
    CASE WHEN low_price > least(open_price, close_price) THEN 'low_above_body' END,
    CASE WHEN epoch_us(close_time) <> epoch_us(open_time) + 1800000000 - 1000 THEN 'bad_close_time' END,
    CASE WHEN epoch_us(open_time) % 1800000000 <> 0 THEN 'misaligned' END,
    CASE WHEN volume < 0 OR num_trades < 0 THEN 'negative' END,
    CASE WHEN num_trades > 0 AND volume = 0 THEN 'trades_without_volume' END,
    CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL OR volume IS NULL THEN 'null_value' END
  ]) AS rule FROM klines)
SELECT * FROM r WHERE rule IS NOT NULL
