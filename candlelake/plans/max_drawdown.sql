-- Worst drawdown per symbol and the earliest date reaching it; worst five.
WITH worst AS (
    SELECT symbol, min(drawdown) AS max_drawdown
    FROM daily_metrics WHERE drawdown IS NOT NULL GROUP BY symbol
),
dated AS (
    SELECT w.symbol, w.max_drawdown, min(d.date) AS date
    FROM worst w JOIN daily_metrics d ON d.symbol = w.symbol AND d.drawdown = w.max_drawdown
    GROUP BY w.symbol, w.max_drawdown
)
SELECT CAST(row_number() OVER (ORDER BY max_drawdown, symbol) AS INTEGER) AS rank, symbol, max_drawdown, date
FROM dated
ORDER BY max_drawdown, symbol
LIMIT 5
