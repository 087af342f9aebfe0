-- Landed envelopes, and usable kline responses in the same layout (DuckDB dialect).
-- Responses get paths that sort after all landed ones, in the order of their ids.
SELECT landed_path, {'ingestion_time_utc': metadata.ingestion_time_utc} AS metadata, data FROM main.kline_envelopes
UNION ALL
SELECT '~/symbol=' || (request_params->>'$.symbol') || '/interval=' || (request_params->>'$.interval') || '/'
       || lpad(CAST(response_id AS VARCHAR), 20, '0'),
       {'ingestion_time_utc': requested_at},
       list_transform(from_json(body, '[["VARCHAR"]]'), lambda k: {
           'open_time': CAST(k[1] AS BIGINT), 'open': k[2], 'high': k[3], 'low': k[4], 'close': k[5], 'volume': k[6],
           'close_time': CAST(k[7] AS BIGINT), 'quote_volume': k[8], 'trade_count': CAST(k[9] AS BIGINT),
           'taker_buy_base_volume': k[10], 'taker_buy_quote_volume': k[11]})
FROM feed_responses
WHERE endpoint = '/api/v3/klines' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
