-- The best configuration across datasets under seven rules.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND method IN ('random', 'grid')
),
scores AS (SELECT model, method, fraction, dataset, config_id, avg(score) AS s FROM scored GROUP BY ALL),
standardized AS (
    SELECT *, if(min(s) OVER w = max(s) OVER w, 0, (s - avg(s) OVER w) / stddev_pop(s) OVER w) AS z,
           count(DISTINCT dataset) OVER (PARTITION BY model, method, fraction) AS all_datasets
    FROM scores WINDOW w AS (PARTITION BY model, method, fraction, dataset)
),
rules AS (
    SELECT model, method, fraction, config_id, count(*) AS n_datasets, avg(s) AS mean, min(s) AS worst,
           max(s) AS best, stddev_pop(s) AS spread, avg(s) - stddev_pop(s) AS robust, avg(z) AS zscore,
           CASE WHEN count(*) = max(all_datasets) THEN avg(s) END AS shared
    FROM standardized GROUP BY model, method, fraction, config_id
)
SELECT model, method, fraction, rule, config_id, value, n_datasets
FROM (UNPIVOT rules ON mean, worst, best, spread, robust, zscore, shared INTO NAME rule VALUE value)
QUALIFY row_number() OVER (PARTITION BY model, method, fraction, rule
                           ORDER BY round(if(rule = 'spread', value, -value), 9), config_id) = 1
