-- Every landed response, once per response_id, whose status is not 200 (null included).
SELECT DISTINCT ON (response_id) response_id, feed, symbol, status, body, fetched_at
FROM raw_responses WHERE status IS DISTINCT FROM 200
