-- The training ordinal and frequency of every category of new loans.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
train AS (
    SELECT column_name,
           CASE WHEN raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['purpose', 'housing', 'savings', 'employer', 'sex']) AS column_name,
                 unnest([purpose, housing, savings, employer, sex]::VARCHAR[]) AS raw
          FROM loans)
),
arrived AS (
    SELECT row_id, column_name,
           CASE WHEN raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['purpose', 'housing', 'savings', 'employer', 'sex']) AS column_name,
                 unnest([purpose, housing, savings, employer, sex]::VARCHAR[]) AS raw
          FROM arrivals)
),
vocabulary AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS ordinal,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM train WHERE x IS NOT NULL GROUP BY column_name, x
)
SELECT row_id, column_name, coalesce(ordinal, if(x IS NULL, -2, -1)) AS code, coalesce(share, 0) AS frequency
FROM arrived LEFT JOIN vocabulary USING (column_name, x)
