-- Route each question to the named query whose keywords occur most often
-- in the lower-cased text; ties go to the earlier route; no match is null.
WITH routes(route, ord, keywords) AS (
    VALUES
        ('top_volatility', 0, ['highest', 'volatility', 'most volatile', 'riskiest']),
        ('top_movers', 1, ['largest', 'return', 'biggest gain', 'biggest drop', 'best performer', 'worst performer']),
        ('stale_alerts', 2, ['stale', 'stale price', 'missing data', 'old data']),
        ('breaks_by_severity', 3, ['quality', 'breaks', 'errors', 'data quality', 'issues']),
        ('nav_breakdown', 4, ['nav', 'portfolio', 'total value', 'net worth', 'portfolio value']),
        ('nav_change', 5, ['changed', 'change', 'nav change', 'portfolio change', 'what changed']),
        ('recent_averages', 6, ['moving average', 'sma', 'average price', 'ma']),
        ('max_drawdown', 7, ['drawdown', 'max drawdown', 'worst loss']),
        ('volume_summary', 8, ['volume', 'liquidity', 'trading volume']),
        ('price_summary', 9, ['price', 'current price', 'latest price', 'how much'])
),
scored AS (
    SELECT q.question_id, r.route, r.ord,
           list_count(list_filter(r.keywords, lambda kw: coalesce(contains(lower(q.text), kw), false))) AS score
    FROM questions q, routes r
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, ord) AS rn FROM scored
)
SELECT question_id, CASE WHEN score > 0 THEN route END AS route, CAST(score AS INTEGER) AS score
FROM best
WHERE rn = 1
