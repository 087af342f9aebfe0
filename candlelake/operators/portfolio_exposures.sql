-- Positions valued at the table-wide latest daily close: cash at its
-- quantity, an unpriced asset at 1.0 a unit; NAV per portfolio, allocation
-- and daily profit only when NAV is positive. No daily rows, no output.
WITH latest AS (
    SELECT max(date) AS as_of_date FROM daily_metrics
),
prices AS (
    SELECT symbol, close, daily_return FROM daily_metrics WHERE date = (SELECT as_of_date FROM latest)
),
valued AS (
    SELECT p.position_id, p.portfolio_id, p.symbol, p.asset_name, p.quantity, p.asset_type,
           p.entry_price, p.entry_date,
           CASE WHEN p.symbol = 'CASH' THEN NULL ELSE pr.close END AS close,
           CASE WHEN p.symbol = 'CASH' THEN 0.0 ELSE coalesce(pr.daily_return, 0.0) END AS daily_return,
           CASE WHEN p.symbol = 'CASH' THEN p.quantity ELSE p.quantity * coalesce(pr.close, 1.0) END AS market_value,
           (SELECT as_of_date FROM latest) AS as_of_date,
           p.symbol <> 'CASH' AND pr.close IS NULL AS price_missing
    FROM positions p LEFT JOIN prices pr ON p.symbol = pr.symbol
    WHERE (SELECT as_of_date FROM latest) IS NOT NULL
),
navs AS (
    SELECT *, sum(market_value) OVER (PARTITION BY portfolio_id) AS total_nav FROM valued
)
SELECT position_id, portfolio_id, symbol, asset_name, quantity, asset_type, entry_price, entry_date,
       close, daily_return, market_value,
       CASE WHEN total_nav > 0 THEN market_value / total_nav * 100 END AS allocation_pct,
       CASE WHEN total_nav > 0 THEN market_value * daily_return END AS daily_pnl,
       total_nav, as_of_date, price_missing
FROM navs
