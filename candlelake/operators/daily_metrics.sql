-- Daily metrics from hourly silver candles (DuckDB dialect). Expects a
-- relation named silver_candles. Frames count rows, not calendar days.
WITH daily AS (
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
),
ret AS (
    SELECT *,
        close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS daily_return
    FROM daily
)
SELECT
    symbol, date, open, high, low, close, volume, quote_volume, trade_count,
    daily_return,
    high - low AS high_low_range,
    volume * close AS dollar_volume,
    stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7d,
    stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS sma_7,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS sma_30,
    close / nullif(max(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown,
    CASE WHEN volume > 0 THEN quote_volume / nullif(volume, 0) ELSE close END AS vwap_approx,
    CASE WHEN volume > 0 THEN volume / nullif(
            CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END, 0)
         ELSE 0.0 END AS liquidity_proxy
FROM ret
