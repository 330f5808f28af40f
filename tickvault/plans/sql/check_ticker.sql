-- One row per daily ticker row and broken consistency rule.
WITH r AS (
  SELECT id, symbol, close_time, unnest([
    CASE WHEN count > 0 AND count <> last_id - first_id + 1 THEN 'id_range' END,
    CASE WHEN count = 0 AND (first_id <> -1 OR last_id <> -1) THEN 'empty_ids' END,
    CASE WHEN high_price < low_price OR open_price < low_price OR open_price > high_price
              OR last_price < low_price OR last_price > high_price THEN 'range' END,
    CASE WHEN epoch_us(close_time) - epoch_us(open_time) <> 86400000000 THEN 'window' END,
    CASE WHEN quote_volume IS NOT NULL AND NOT regexp_full_match(quote_volume, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'quote_volume_text' END
  ]) AS rule FROM daily_ticker)
SELECT * FROM r WHERE rule IS NOT NULL
