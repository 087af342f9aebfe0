-- Every silver candle marked up (close at or above open) with its percent
-- change from the open.
SELECT symbol, "interval", open_time_utc,
       close >= open AS up,
       (close - open) / nullif(open, 0) * 100 AS change_pct
FROM silver_candles
