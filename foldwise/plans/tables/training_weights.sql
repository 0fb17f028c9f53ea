-- Weights that balance the classes, and weights that offset bias between the sexes.
WITH labelled AS (SELECT *, (defaulted = 'yes')::INT AS label FROM loans WHERE defaulted IN ('no', 'yes')),
grouped AS (
    SELECT row_id, label,
           CASE WHEN sex NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN sex END AS sex
    FROM labelled
)
SELECT row_id,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS class_weight,
       count(*) OVER (PARTITION BY sex) * count(*) OVER (PARTITION BY label)
           / (count(*) OVER () * count(*) OVER (PARTITION BY sex, label)) AS fair_weight
FROM grouped
