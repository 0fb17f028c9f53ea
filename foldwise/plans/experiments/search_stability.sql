-- When each study set records and when its best score settled.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score)
),
progress AS (
    SELECT dataset, model, method, fraction, row_number() OVER w AS iteration, trial_id, score,
           max(score) OVER w AS best_so_far
    FROM scored WINDOW w AS (PARTITION BY dataset, model, method, fraction ORDER BY trial_no, trial_id)
),
steps AS (
    SELECT *, round(best_so_far - lag(best_so_far, 1, 0) OVER w, 9) AS step,
           round(lead(best_so_far, 10) OVER w - best_so_far, 9) AS coming_gain,
           max(best_so_far) OVER (PARTITION BY dataset, model, method, fraction) AS final_best
    FROM progress WINDOW w AS (PARTITION BY dataset, model, method, fraction ORDER BY iteration)
),
ahead AS (
    SELECT *, sum((step < 0.001)::INT) OVER (PARTITION BY dataset, model, method, fraction ORDER BY iteration
                                             ROWS BETWEEN 1 FOLLOWING AND 9 FOLLOWING) AS small_steps
    FROM steps
)
SELECT dataset, model, method, fraction, count(*) AS n_trials, max(score) AS best_score,
       count(*) FILTER (iteration = 1 OR step > 0) AS n_records, count(*) FILTER (step > 0.01) AS n_big_gains,
       max(iteration) FILTER (step > 0.01) AS last_big_gain,
       coalesce(min(iteration) FILTER (coming_gain < 0.001), count(*)) AS patience_at,
       min(iteration) FILTER (small_steps = 9) AS plateau_at,
       min(iteration) FILTER (round(best_so_far - 0.999 * final_best, 9) >= 0) AS ratio_at
FROM ahead GROUP BY dataset, model, method, fraction
