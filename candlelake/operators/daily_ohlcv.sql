-- Daily OHLCV per symbol and UTC date from hourly silver candles (DuckDB
-- dialect). Expects a relation named silver_candles. Open and close come
-- from the day's first and last candle (a null value stays null); sums
-- skip nulls.
SELECT
    symbol,
    CAST(open_time_utc AS DATE) AS date,
    arg_min_null(open, open_time_utc) AS open,
    max(high) AS high,
    min(low) AS low,
    arg_max_null(close, open_time_utc) AS close,
    sum(volume) AS volume,
    sum(quote_volume) AS quote_volume,
    CAST(sum(trade_count) AS BIGINT) AS trade_count
FROM silver_candles
WHERE "interval" = '1h'
GROUP BY 1, 2
