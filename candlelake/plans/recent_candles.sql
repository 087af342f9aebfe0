-- The 200 newest 1h candles of QVELUSDT, oldest first.
SELECT open_time_utc, close_time_utc, open, high, low, close, volume, quote_volume, trade_count
FROM (
    SELECT * FROM silver_candles
    WHERE symbol = 'QVELUSDT' AND "interval" = '1h'
    ORDER BY open_time_utc DESC
    LIMIT 200
)
ORDER BY open_time_utc
