-- Candle counts and close differences of the secondary feed, per series.
WITH secondary AS (
    SELECT symbol, "interval", open_time AS open_time_utc, close FROM bar_feed
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingestion_time DESC, feed_seq DESC) = 1
),
both_feeds AS (
    SELECT coalesce(p.symbol, s.symbol) AS symbol, coalesce(p."interval", s."interval") AS "interval",
           p.open_time_utc AS ours, s.open_time_utc AS theirs,
           CASE WHEN p.close <> 0 THEN abs(s.close - p.close) / abs(p.close) END AS difference
    FROM silver_candles p FULL JOIN secondary s
      ON p.symbol = s.symbol AND p."interval" = s."interval" AND p.open_time_utc = s.open_time_utc
)
SELECT symbol, "interval", count(ours) AS primary_bars, count(theirs) AS secondary_bars,
       count(*) FILTER (WHERE ours IS NOT NULL AND theirs IS NOT NULL) AS matched_bars,
       count(difference) AS compared_bars, avg(difference) AS mean_close_diff, max(difference) AS max_close_diff
FROM both_feeds
GROUP BY symbol, "interval"
