-- Daily metrics rows on the table-wide latest date (DuckDB dialect). Expects
-- a relation named daily_metrics; a symbol lagging that date drops out.
SELECT *
FROM daily_metrics
WHERE date = (SELECT max(date) FROM daily_metrics)
