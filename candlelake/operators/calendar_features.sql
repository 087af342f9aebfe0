-- Calendar parts of every silver candle's UTC open time; weekday 0 is Monday.
SELECT symbol, "interval", open_time_utc,
       CAST(minute(open_time_utc) AS INTEGER) AS minute,
       CAST(hour(open_time_utc) AS INTEGER) AS hour,
       CAST(isodow(open_time_utc) - 1 AS INTEGER) AS weekday,
       CAST(day(open_time_utc) AS INTEGER) AS day,
       CAST(month(open_time_utc) AS INTEGER) AS month
FROM silver_candles
