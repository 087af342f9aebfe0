-- Close, range and return of every symbol on the table-wide latest date.
SELECT symbol, close, date, high, low, daily_return
FROM daily_metrics
WHERE date = (SELECT max(date) FROM daily_metrics)
