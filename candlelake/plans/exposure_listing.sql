-- Positions numbered by allocation within their portfolio, with missing
-- numbers shown as zero before ranking.
WITH zeroed AS (
    SELECT position_id, portfolio_id, symbol, asset_name,
           coalesce(quantity, 0.0) AS quantity, coalesce(market_value, 0.0) AS market_value,
           coalesce(allocation_pct, 0.0) AS allocation_pct, coalesce(daily_pnl, 0.0) AS daily_pnl,
           coalesce(total_nav, 0.0) AS total_nav
    FROM portfolio_exposures
)
SELECT position_id, portfolio_id,
       CAST(row_number() OVER (PARTITION BY portfolio_id
                               ORDER BY allocation_pct DESC, position_id ASC) AS INTEGER) AS rank,
       symbol, asset_name, quantity, market_value, allocation_pct, daily_pnl, total_nav
FROM zeroed
