-- How often and by how much each method beats the untuned settings.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND fraction = 100
),
untuned AS (SELECT dataset, model, avg(score) AS base FROM scored WHERE method = 'default' GROUP BY ALL),
gains AS (
    SELECT model, method, max(score) - base AS gain FROM scored JOIN untuned USING (dataset, model)
    WHERE method IN ('random', 'grid', 'bayes') GROUP BY dataset, model, method, base
)
SELECT model, method, count(*) AS n_datasets, avg(gain) AS mean_gain, median(gain) AS median_gain,
       stddev_samp(gain) AS stddev_gain, 100 * avg((round(gain, 9) > 0.001)::INT) AS win_pct
FROM gains GROUP BY model, method
