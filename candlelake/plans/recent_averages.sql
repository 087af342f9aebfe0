-- Closes with their 7- and 30-row moving averages on the last 31 dates
-- (DuckDB dialect). Expects a relation named daily_metrics; sorted by symbol,
-- then newest date first, first 30 rows.
SELECT symbol, date, close, sma_7, sma_30
FROM daily_metrics
WHERE date >= (SELECT max(date) FROM daily_metrics) - 30
ORDER BY symbol ASC, date DESC
LIMIT 30
