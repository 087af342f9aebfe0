-- Per forecast step, the median over samples of each predicted column
-- (copies counted once, NaN as missing; NaN is detected through its text
-- form, which stays reliable where isnan() does not under filters).
WITH once AS (
    SELECT run_id, symbol, "interval", anchor_time, sample, step,
           any_value(forecast_time) AS forecast_time,
           any_value(CASE WHEN lower(CAST(pred_open AS VARCHAR)) = 'nan' THEN NULL ELSE pred_open END) AS o,
           any_value(CASE WHEN lower(CAST(pred_high AS VARCHAR)) = 'nan' THEN NULL ELSE pred_high END) AS h,
           any_value(CASE WHEN lower(CAST(pred_low AS VARCHAR)) = 'nan' THEN NULL ELSE pred_low END) AS l,
           any_value(CASE WHEN lower(CAST(pred_close AS VARCHAR)) = 'nan' THEN NULL ELSE pred_close END) AS c,
           any_value(CASE WHEN lower(CAST(pred_volume AS VARCHAR)) = 'nan' THEN NULL ELSE pred_volume END) AS v
    FROM sample_paths
    GROUP BY ALL
)
SELECT run_id, symbol, "interval", anchor_time, step, min(forecast_time) AS forecast_time,
       count(DISTINCT sample) AS n_samples,
       quantile_cont(o, 0.5) AS med_open, quantile_cont(h, 0.5) AS med_high,
       quantile_cont(l, 0.5) AS med_low, quantile_cont(c, 0.5) AS med_close,
       quantile_cont(v, 0.5) AS med_volume
FROM once
GROUP BY run_id, symbol, "interval", anchor_time, step
