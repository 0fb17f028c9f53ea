-- Each study's five best trials under three ways of valuing fold scores.
WITH completed AS (SELECT DISTINCT * FROM trials WHERE state = 'COMPLETE'),
valued AS (
    SELECT dataset, model, method, fraction, trial_no, trial_id, list_avg(fold_scores) AS mean,
           mean - 0.25 * list_stddev_pop(fold_scores) AS stable,
           list_median(fold_scores) - 1.4826 * list_mad(fold_scores) AS robust
    FROM completed WHERE len(fold_scores) > 0 AND len([s FOR s IN fold_scores IF isfinite(s)]) = len(fold_scores)
)
SELECT dataset, model, method, fraction, rule,
       (row_number() OVER (PARTITION BY dataset, model, method, fraction, rule
                           ORDER BY round(value, 9) DESC, trial_no, trial_id))::INT AS position,
       trial_id, value
FROM (UNPIVOT valued ON mean, stable, robust INTO NAME rule VALUE value) QUALIFY position <= 5
