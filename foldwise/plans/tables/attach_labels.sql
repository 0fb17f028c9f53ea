-- New loans matched with their reported outcomes.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
reports AS (
    SELECT row_id, count(*) FILTER (defaulted = 'yes') AS n_yes, count(*) FILTER (defaulted = 'no') AS n_no
    FROM (SELECT DISTINCT * FROM loan_outcomes) GROUP BY row_id
)
SELECT row_id,
       CASE WHEN received_at IS NULL THEN 'no_features'
            WHEN coalesce(n_yes + n_no, 0) = 0 THEN 'no_label'
            WHEN n_yes > 0 AND n_no > 0 THEN 'conflict'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN (n_yes > 0)::INT END AS label,
       coalesce(n_yes + n_no, 0) AS n_reports, age, purpose
FROM arrivals FULL JOIN reports USING (row_id)
