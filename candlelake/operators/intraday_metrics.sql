-- Every silver candle with range and return in percent and dollar volume.
SELECT symbol, "interval", open_time_utc, open, high, low, close, volume,
       (high - low) / nullif(low, 0) * 100 AS intraday_range_pct,
       (close - open) / nullif(open, 0) * 100 AS intraday_return_pct,
       volume * close AS dollar_volume
FROM silver_candles
