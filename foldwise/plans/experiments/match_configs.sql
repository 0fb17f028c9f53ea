-- The random trials of the shared defaults.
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
)
SELECT trial_id, dataset, model, method, fraction, config_id, score
FROM scored JOIN defaults USING (dataset, model, fraction) WHERE method = 'random' AND config_id = default_config_id
