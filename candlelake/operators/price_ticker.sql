-- Each symbol's latest daily close and its percent change from the daily
-- candle before it.
WITH bars AS (
    SELECT symbol, open_time_utc, close,
           lag(close) OVER (PARTITION BY symbol ORDER BY open_time_utc) AS prev,
           row_number() OVER (PARTITION BY symbol ORDER BY open_time_utc DESC) AS newest
    FROM silver_candles
    WHERE "interval" = '1d'
)
SELECT symbol, open_time_utc, close AS last_close,
       (close - prev) / nullif(prev, 0) * 100 AS change_pct
FROM bars
WHERE newest = 1
