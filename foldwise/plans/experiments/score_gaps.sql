-- Box-plot statistics of the gaps to the shared default.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score)
),
config_scores AS (
    SELECT model, fraction, config_id, dataset, avg(score) AS default_score
    FROM scored WHERE method = 'random' GROUP BY ALL
),
winners AS (
    SELECT model, fraction, config_id FROM config_scores GROUP BY model, fraction, config_id
    QUALIFY row_number() OVER (PARTITION BY model, fraction ORDER BY round(avg(default_score), 9) DESC, config_id) = 1
),
defaults AS (
    SELECT dataset, model, fraction, config_id AS default_config_id, default_score
    FROM config_scores JOIN winners USING (model, fraction, config_id)
),
gaps AS (
    SELECT trial_id, dataset, model, fraction, config_id, default_score, score - default_score AS gap,
           100 * gap / nullif(default_score, 0) AS gap_pct
    FROM scored JOIN defaults USING (dataset, model, fraction)
    WHERE method = 'random' AND config_id <> default_config_id
)
SELECT dataset, model, fraction, count(*) AS n_gaps, round(avg(gap), 12) AS mean,
       round(stddev_samp(gap), 12) AS stddev, round(min(gap), 12) AS minimum,
       round(quantile_cont(gap, 0.25), 12) AS q1, round(median(gap), 12) AS median,
       round(quantile_cont(gap, 0.75), 12) AS q3, round(max(gap), 12) AS maximum, round(avg(gap_pct), 12) AS mean_pct
FROM gaps GROUP BY dataset, model, fraction
