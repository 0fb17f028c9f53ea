-- The three best trials of every study.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score)
)
SELECT dataset, model, method, fraction,
       (row_number() OVER (PARTITION BY dataset, model, method, fraction
                           ORDER BY score DESC, trial_no, trial_id))::INT AS position,
       trial_id, config_id, score
FROM scored QUALIFY position <= 3
