-- Top five seven-day volatilities on the table-wide latest date.
SELECT CAST(row_number() OVER (ORDER BY volatility_7d DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, volatility_7d, volatility_30d
FROM daily_metrics
WHERE date = (SELECT max(date) FROM daily_metrics)
ORDER BY volatility_7d DESC NULLS LAST, symbol
LIMIT 5
