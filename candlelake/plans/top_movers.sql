-- Five largest absolute daily returns on the table-wide latest date.
SELECT CAST(row_number() OVER (ORDER BY abs(daily_return) DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, daily_return, date
FROM daily_metrics
WHERE date = (SELECT max(date) FROM daily_metrics)
ORDER BY abs(daily_return) DESC NULLS LAST, symbol
LIMIT 5
