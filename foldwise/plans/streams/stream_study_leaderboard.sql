-- The progress and best trial of every study.
WITH logged AS (SELECT DISTINCT *, state = 'COMPLETE' AND isfinite(score) AS is_scored FROM trials)
SELECT dataset, model, method, fraction, count(*) AS n_trials, count(*) FILTER (state = 'FAIL') AS n_failed,
       count(*) FILTER (is_scored) AS n_scored, max(score) FILTER (is_scored) AS best_score,
       first(trial_id ORDER BY score DESC, trial_no, trial_id) FILTER (is_scored) AS best_trial_id,
       max(started_at) AS last_started_at
FROM logged GROUP BY dataset, model, method, fraction
