-- Each silver series' newest 256 candles (all if fewer), numbered from 0 at
-- the oldest; series with fewer than two candles are skipped.
WITH ranked AS (
    SELECT symbol, "interval", open_time_utc, open, high, low, close, volume,
           row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time_utc DESC) AS rn,
           count(*) OVER (PARTITION BY symbol, "interval") AS n
    FROM silver_candles
)
SELECT symbol, "interval", CAST(least(n, 256) - rn AS INTEGER) AS pos, open_time_utc,
       open, high, low, close, volume
FROM ranked
WHERE rn <= 256 AND n >= 2
