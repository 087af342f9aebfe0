-- Requests for missing candles, found by listing every wanted bar.
WITH wanted AS (
    SELECT i.symbol, w."interval", w.width, unnest(generate_series(
        CAST(ceil(greatest(epoch(TIMESTAMPTZ '2026-01-05 00:00:00+00'), epoch(i.listed_at)) / w.width) AS BIGINT),
        CAST(epoch(TIMESTAMPTZ '2026-05-05 00:00:00+00') AS BIGINT) // w.width - 1)) AS bar
    FROM instruments i, (VALUES ('1m', 60), ('5m', 300), ('1h', 3600), ('1d', 86400)) AS w("interval", width)
    WHERE i.status = 'TRADING'
),
missing AS (
    SELECT *, bar - row_number() OVER (PARTITION BY symbol, "interval" ORDER BY bar) AS gap
    FROM wanted
    WHERE NOT EXISTS (SELECT 1 FROM silver_candles c WHERE c.symbol = wanted.symbol AND c."interval" = wanted."interval"
                      AND epoch_us(c.open_time_utc) = wanted.bar * wanted.width * 1000000)
),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol, "interval", gap ORDER BY bar) - 1) // 1000 AS part FROM missing
)
SELECT symbol, "interval", make_timestamp(min(bar * width) * 1000000) AS start_time,
       make_timestamp(max(bar * width) * 1000000) AS end_time, CAST(count(*) AS INTEGER) AS bars
FROM placed
GROUP BY symbol, "interval", gap, part
