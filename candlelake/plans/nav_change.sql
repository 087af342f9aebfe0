-- Per portfolio, the five positions with the largest absolute daily profit
-- or loss (missing values last, position id breaking ties), ranked from 1.
SELECT portfolio_id, rank, position_id, symbol, daily_pnl, daily_return, market_value
FROM (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY portfolio_id
                                   ORDER BY abs(daily_pnl) DESC NULLS LAST, position_id ASC) AS INTEGER) AS rank
    FROM portfolio_exposures
) AS ranked
WHERE rank <= 5
