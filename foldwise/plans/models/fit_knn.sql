-- The vote of the five nearest loans, by comparing all pairs.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
labelled AS (SELECT *, (defaulted = 'yes')::INT AS label FROM loans WHERE defaulted IN ('no', 'yes')),
train AS (
    SELECT row_id, label, column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'amount', 'debt_ratio', 'on_time_pct']) AS column_name,
                 unnest([age, amount, debt_ratio, on_time_pct]::DOUBLE[]) AS raw
          FROM labelled)
),
arrived AS (
    SELECT row_id, column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'amount', 'debt_ratio', 'on_time_pct']) AS column_name,
                 unnest([age, amount, debt_ratio, on_time_pct]::DOUBLE[]) AS raw
          FROM arrivals)
),
medians AS (SELECT column_name, coalesce(median(x), 0) AS fill FROM train GROUP BY column_name),
learned AS (
    SELECT column_name, fill, avg(coalesce(x, fill)) AS centre,
           coalesce(nullif(stddev_pop(coalesce(x, fill)), 0), 1) AS spread
    FROM train JOIN medians USING (column_name) GROUP BY column_name, fill
),
known AS (SELECT *, (coalesce(x, fill) - centre) / spread AS z FROM train JOIN learned USING (column_name)),
asked AS (SELECT *, (coalesce(x, fill) - centre) / spread AS z FROM arrived JOIN learned USING (column_name)),
points AS (SELECT row_id, label, list(z ORDER BY column_name) AS v FROM known GROUP BY row_id, label),
queries AS (SELECT row_id, list(z ORDER BY column_name) AS v FROM asked GROUP BY row_id),
pairs AS (
    SELECT q.row_id, p, t.row_id AS neighbour, label,
           CASE WHEN p = 2 THEN list_distance(q.v, t.v)
                ELSE abs(q.v[1] - t.v[1]) + abs(q.v[2] - t.v[2]) + abs(q.v[3] - t.v[3]) + abs(q.v[4] - t.v[4])
                END AS distance
    FROM queries q, points t, (VALUES (1), (2)) orders(p)
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY row_id, p ORDER BY round(distance, 9), neighbour) AS place
    FROM pairs QUALIFY place <= 5
)
SELECT row_id, p, arg_min(neighbour, place) AS nearest_id, avg(label) AS uniform_share,
       coalesce(avg(label) FILTER (distance = 0), sum(label / distance) / sum(1 / distance)) AS weighted_share
FROM nearest GROUP BY row_id, p
