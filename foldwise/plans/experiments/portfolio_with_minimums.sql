-- The most widely tested configurations, with at least three of every model.
WITH means AS (
    SELECT model, param_index, dataset_id, avg(acc) AS acc FROM bench_results WHERE isfinite(acc) GROUP BY ALL
),
configs AS (
    SELECT model, param_index, count(*) AS n_datasets, avg(acc) AS mean_acc,
           list((dataset_id, round(acc, 9)) ORDER BY dataset_id) AS vector
    FROM means GROUP BY model, param_index
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_datasets DESC, round(mean_acc, 9) DESC, model, param_index) AS place
    FROM configs
),
different AS (SELECT * FROM ranked QUALIFY place = min(place) OVER (PARTITION BY model, vector)),
reasons AS (
    SELECT *, if(row_number() OVER (PARTITION BY model ORDER BY place) <= 3, 'minimum', 'fill') AS reason FROM different
),
chosen AS (SELECT * FROM reasons QUALIFY reason = 'minimum' OR row_number() OVER (ORDER BY reason DESC, place) <= 50)
SELECT (row_number() OVER (ORDER BY place))::INT AS position, model, param_index, n_datasets, mean_acc, reason
FROM chosen
