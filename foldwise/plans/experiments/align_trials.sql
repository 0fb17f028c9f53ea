-- Each random configuration's score with a quarter and with all of the data.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND method = 'random' AND fraction IN (25, 100)
)
SELECT dataset, model, config_id,
       avg(score) FILTER (fraction = 25) AS score_25, avg(score) FILTER (fraction = 100) AS score_100
FROM scored GROUP BY dataset, model, config_id
