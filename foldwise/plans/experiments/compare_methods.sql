-- Untuned, shared, random and Bayesian scores side by side.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND fraction = 100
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
sides AS (
    SELECT dataset, model, avg(score) FILTER (method = 'default') AS untuned, max(default_score) AS shared,
           max(score) FILTER (method = 'random') AS best_random, max(score) FILTER (method = 'bayes') AS best_bayes
    FROM scored LEFT JOIN defaults USING (dataset, model, fraction) GROUP BY dataset, model
)
SELECT *, shared - untuned AS shared_gain, best_random - untuned AS random_gain, best_bayes - untuned AS bayes_gain,
       100 * (best_bayes - best_random) / nullif(best_random, 0) AS bayes_vs_random_pct
FROM sides
