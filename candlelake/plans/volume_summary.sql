-- Volume, quote volume and mean liquidity over the last eight dates.
SELECT symbol, sum(volume) AS total_volume, sum(quote_volume) AS total_quote_volume,
       avg(liquidity_proxy) AS avg_liquidity
FROM daily_metrics
WHERE date >= (SELECT max(date) FROM daily_metrics) - INTERVAL 7 DAY
GROUP BY symbol
