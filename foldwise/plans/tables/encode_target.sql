-- The employer's smoothed default rate, from the labelled rows outside each row's fold.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
labelled AS (SELECT *, (defaulted = 'yes')::INT AS label FROM loans WHERE defaulted IN ('no', 'yes')),
everyone AS (
    SELECT source, row_id, fold, label,
           CASE WHEN employer NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN employer END AS category
    FROM (SELECT 'train' AS source, row_id, (row_id % 5 + 5) % 5 AS fold, label, employer FROM labelled
          UNION ALL SELECT 'new', row_id, -1, NULL, employer FROM arrivals)
),
outside AS (
    SELECT f.fold, e.category, e.label FROM range(-1, 5) f(fold) JOIN everyone e ON e.fold NOT IN (f.fold, -1)
),
overall AS (SELECT fold, avg(label) AS g FROM outside GROUP BY fold),
categories AS (SELECT fold, category, count(*) AS n, avg(label) AS p FROM outside GROUP BY fold, category)
SELECT source, row_id,
       CASE WHEN n IS NULL OR g IN (0, 1) THEN g
            ELSE g + (p - g) * n / (n + p * (1 - p) / (g * (1 - g))) END AS encoded
FROM everyone e LEFT JOIN overall USING (fold)
LEFT JOIN categories c ON c.fold = e.fold AND c.category IS NOT DISTINCT FROM e.category
