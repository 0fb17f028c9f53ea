-- The trials that beat all earlier ones of their study.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score)
)
SELECT dataset, model, method, fraction, row_number() OVER w AS iteration, trial_id, score
FROM scored WINDOW w AS (PARTITION BY dataset, model, method, fraction ORDER BY trial_no, trial_id)
QUALIFY iteration = 1 OR score > max(score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
