-- New loans filled with training medians, means, modes and a constant.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
texts AS (
    SELECT column_name,
           CASE WHEN raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['housing', 'employer']) AS column_name,
                 unnest([housing, employer]::VARCHAR[]) AS raw
          FROM loans)
),
modes AS (
    SELECT column_name, x FROM texts WHERE x IS NOT NULL GROUP BY column_name, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x) = 1
),
gaps AS (
    SELECT row_id, age::DOUBLE AS age, dependents::DOUBLE AS dependents,
           CASE WHEN isfinite(income) THEN income::DOUBLE END AS income,
           CASE WHEN isfinite(debt_ratio) THEN debt_ratio::DOUBLE END AS debt_ratio,
           CASE WHEN isfinite(balance) THEN balance::DOUBLE END AS balance,
           CASE WHEN housing NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN housing END AS housing,
           CASE WHEN employer NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN employer END AS employer,
           CASE WHEN purpose NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN purpose END AS purpose
    FROM arrivals
)
SELECT row_id,
       coalesce(g.age, (SELECT median(age::DOUBLE) FROM loans)) AS age,
       coalesce(g.dependents, (SELECT median(dependents::DOUBLE) FROM loans)) AS dependents,
       coalesce(g.income, (SELECT avg(income) FROM loans WHERE isfinite(income))) AS income,
       coalesce(g.debt_ratio, (SELECT avg(debt_ratio) FROM loans WHERE isfinite(debt_ratio))) AS debt_ratio,
       coalesce(g.balance, (SELECT avg(balance) FROM loans WHERE isfinite(balance))) AS balance,
       coalesce(g.housing, (SELECT x FROM modes WHERE column_name = 'housing')) AS housing,
       coalesce(g.employer, (SELECT x FROM modes WHERE column_name = 'employer')) AS employer,
       coalesce(g.purpose, '(NA)') AS purpose,
       (8 - list_count([g.age, g.dependents, g.income, g.debt_ratio, g.balance])
          - list_count([g.housing, g.employer, g.purpose]))::INT AS n_filled
FROM gaps g
