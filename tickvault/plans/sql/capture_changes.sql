-- Envelopes that turn the mirror snapshot (old) into the serving snapshot (new).
WITH o AS (SELECT id, symbol, trade_id, price, qty, time FROM mirror_trades WHERE id IS NOT NULL),
n AS (SELECT id, symbol, trade_id, price, qty, time FROM served_trades WHERE id IS NOT NULL)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN o.id IS NOT NULL THEN struct_pack(id := o.id, symbol := o.symbol, trade_id := o.trade_id, price := o.price, qty := o.qty, time := o.time) END AS before,
       CASE WHEN n.id IS NOT NULL THEN struct_pack(id := n.id, symbol := n.symbol, trade_id := n.trade_id, price := n.price, qty := n.qty, time := n.time) END AS after,
       1773014400000::BIGINT AS ts_ms
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.symbol IS DISTINCT FROM n.symbol OR o.trade_id IS DISTINCT FROM n.trade_id
   OR o.price IS DISTINCT FROM n.price OR o.qty IS DISTINCT FROM n.qty OR o.time IS DISTINCT FROM n.time
