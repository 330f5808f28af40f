-- Each symbol's last priced trade in (time, trade_id) order.
SELECT symbol, last(trade_id ORDER BY time, trade_id) AS trade_id,
       last(price ORDER BY time, trade_id) AS price, last(time ORDER BY time, trade_id) AS time
FROM recent_trades WHERE price IS NOT NULL GROUP BY symbol
