-- Each portfolio's positions numbered by allocation, largest first
-- (missing allocations last, position id breaking ties).
SELECT position_id, portfolio_id,
       CAST(row_number() OVER (PARTITION BY portfolio_id
                               ORDER BY allocation_pct DESC NULLS LAST, position_id ASC) AS INTEGER) AS rank,
       symbol, asset_name, quantity, market_value, allocation_pct, daily_pnl, total_nav
FROM portfolio_exposures
