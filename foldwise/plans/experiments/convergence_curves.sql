-- The running best averaged over datasets.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score)
),
progress AS (
    SELECT dataset, model, method, fraction, row_number() OVER w AS iteration, trial_id, score,
           max(score) OVER w AS best_so_far
    FROM scored WINDOW w AS (PARTITION BY dataset, model, method, fraction ORDER BY trial_no, trial_id)
)
SELECT model, method, fraction, iteration, count(*) AS n_studies, avg(best_so_far) AS mean_best,
       median(best_so_far) AS median_best
FROM progress GROUP BY ALL
