-- First load (smallest id) of every (symbol, trade_id).
SELECT id, symbol, trade_id, price, qty, time FROM recent_trades
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
