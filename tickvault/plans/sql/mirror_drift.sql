-- Ids per drift status between the serving table and its mirror.
WITH s AS (SELECT * FROM served_trades WHERE id IS NOT NULL), m AS (SELECT * FROM mirror_trades WHERE id IS NOT NULL)
SELECT CASE WHEN m.id IS NULL THEN 'only_serving' WHEN s.id IS NULL THEN 'only_mirror'
            WHEN s.symbol IS NOT DISTINCT FROM m.symbol AND s.trade_id IS NOT DISTINCT FROM m.trade_id
             AND s.price IS NOT DISTINCT FROM m.price AND s.qty IS NOT DISTINCT FROM m.qty
             AND s.time IS NOT DISTINCT FROM m.time THEN 'equal' ELSE 'differs' END AS status,
       count(*) AS rows
FROM s FULL OUTER JOIN m ON s.id = m.id GROUP BY 1
