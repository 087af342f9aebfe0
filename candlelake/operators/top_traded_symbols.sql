-- Per UTC date, the ten symbols with the highest traded value (price times
-- quantity over kept trades with a quantity); ties by symbol.
WITH daily AS (
    SELECT CAST(trade_time::TIMESTAMP AS DATE) AS date, symbol,
           sum(price * qty) AS turnover, count(*) AS trade_count
    FROM kept_trades
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY turnover DESC NULLS LAST, symbol) AS rank
    FROM daily
)
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, turnover, trade_count
FROM ranked
WHERE rank <= 10
