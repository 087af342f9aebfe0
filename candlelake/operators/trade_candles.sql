-- Hourly candles from kept trades (relation kept_trades), UTC-aligned hours.
WITH bucketed AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, trade_time::TIMESTAMP) AS open_time_utc FROM kept_trades
)
SELECT symbol, '1h' AS "interval", open_time_utc,
       open_time_utc + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS close_time_utc,
       arg_min(price, (trade_time, trade_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, trade_id)) AS close,
       sum(qty) AS volume, sum(price * qty) AS quote_volume,
       count(*) AS trade_count
FROM bucketed
GROUP BY symbol, open_time_utc
