-- Hourly candles from event ticks: upper(event_type) || 'USDT' as the
-- symbol, value as the price, props.k + 1 as the quantity. Events without
-- a timestamp fall in no hour. Events of one time are ordered by id, then price.
WITH ticks AS (
    SELECT upper(event_type) || 'USDT' AS symbol, value AS price,
           CAST(json_extract(props, '$.k') AS DOUBLE) + 1 AS qty, ts, event_id
    FROM events WHERE value > 0 AND ts IS NOT NULL
),
bucketed AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS open_time_utc FROM ticks
)
SELECT symbol, '1h' AS "interval", open_time_utc,
       open_time_utc + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS close_time_utc,
       first(price ORDER BY ts, event_id, price) AS open, max(price) AS high, min(price) AS low, first(price ORDER BY ts DESC, event_id DESC, price DESC) AS close,
       sum(qty) AS volume, sum(price * qty) AS quote_volume, count(*) AS trade_count
FROM bucketed
GROUP BY symbol, open_time_utc
