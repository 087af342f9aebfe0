-- Deduplicated silver candles from landed kline envelopes (DuckDB dialect).
-- One row per (symbol, interval, open time); the copy with the latest
-- ingestion time wins (missing time is oldest), then the greatest landing
-- path, then the greatest array position.
WITH klines AS (
    SELECT
        e.landed_path,
        regexp_extract(e.landed_path, '(?:^|/)symbol=([^/]+)', 1) AS symbol,
        regexp_extract(e.landed_path, '(?:^|/)interval=([^/]+)', 1) AS "interval",
        e.metadata.ingestion_time_utc AS ingestion_time_utc,
        u.pos AS pos,
        e.data[u.pos + 1] AS k
    FROM kline_envelopes e, unnest(range(len(e.data))) AS u(pos)
),
typed AS (
    SELECT
        symbol, "interval", landed_path, pos, ingestion_time_utc,
        make_timestamp(k.open_time * 1000) AS open_time_utc,
        make_timestamp(k.close_time * 1000) AS close_time_utc,
        CASE WHEN regexp_full_match(regexp_replace(k.open, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(k.open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open,
        CASE WHEN regexp_full_match(regexp_replace(k.high, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(k.high, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high,
        CASE WHEN regexp_full_match(regexp_replace(k.low, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(k.low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
        CASE WHEN regexp_full_match(regexp_replace(k.close, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(k.close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(regexp_replace(k.volume, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(k.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume,
        CASE WHEN regexp_full_match(regexp_replace(k.quote_volume, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(k.quote_volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quote_volume,
        k.trade_count AS trade_count
    FROM klines
    WHERE k.open_time IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, "interval", open_time_utc
        ORDER BY ingestion_time_utc DESC NULLS LAST, landed_path DESC, pos DESC) AS rn
    FROM typed
)
SELECT
    symbol,
    CASE WHEN suffix(symbol, 'USDT') AND length(symbol) > 4 THEN left(symbol, length(symbol) - 4)
         WHEN suffix(symbol, 'USDC') AND length(symbol) > 4 THEN left(symbol, length(symbol) - 4)
         WHEN suffix(symbol, 'EUR') AND length(symbol) > 3 THEN left(symbol, length(symbol) - 3)
         ELSE symbol END AS base_asset,
    CASE WHEN suffix(symbol, 'USDT') AND length(symbol) > 4 THEN 'USDT'
         WHEN suffix(symbol, 'USDC') AND length(symbol) > 4 THEN 'USDC'
         WHEN suffix(symbol, 'EUR') AND length(symbol) > 3 THEN 'EUR' END AS quote_asset,
    "interval", open_time_utc, close_time_utc, open, high, low, close, volume, quote_volume,
    trade_count, ingestion_time_utc
FROM ranked
WHERE rn = 1
