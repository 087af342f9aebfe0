-- The 90 latest daily metrics rows of QVELUSDT, oldest first, without trade_count.
SELECT symbol, date, open, high, low, close, volume, quote_volume, daily_return, high_low_range,
       dollar_volume, volatility_7d, volatility_30d, sma_7, sma_30, drawdown, vwap_approx, liquidity_proxy
FROM (
    SELECT * FROM daily_metrics WHERE symbol = 'QVELUSDT' ORDER BY date DESC LIMIT 90
)
ORDER BY date
