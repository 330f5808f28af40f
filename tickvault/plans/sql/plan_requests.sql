-- One request per listed symbol and feed with the endpoint and its query parameters.
WITH s AS (SELECT DISTINCT symbol FROM symbols WHERE symbol IS NOT NULL)
SELECT symbol, 'depth' AS feed, '/api/v3/depth' AS endpoint, MAP {'symbol': symbol, 'limit': '10'} AS params FROM s
UNION ALL SELECT symbol, 'trades', '/api/v3/trades', MAP {'symbol': symbol, 'limit': '10'} FROM s
UNION ALL SELECT symbol, 'klines', '/api/v3/klines', MAP {'symbol': symbol, 'interval': '30m', 'limit': '10'} FROM s
UNION ALL SELECT symbol, 'ticker', '/api/v3/ticker/24hr', MAP {'symbol': symbol, 'type': 'MINI'} FROM s
UNION ALL SELECT symbol, 'price', '/api/v3/ticker/price', MAP {'symbol': symbol} FROM s
