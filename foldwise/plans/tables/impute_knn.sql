-- Missing incomes filled from the three nearest donors, by comparing all pairs.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
scales AS (
    SELECT coalesce(nullif(stddev_pop(age) FILTER (isfinite(age)), 0), 1) AS age,
           coalesce(nullif(stddev_pop(amount) FILTER (isfinite(amount)), 0), 1) AS amount,
           coalesce(nullif(stddev_pop(debt_ratio) FILTER (isfinite(debt_ratio)), 0), 1) AS debt_ratio
    FROM loans
),
pairs AS (
    SELECT a.row_id, d.row_id AS donor, d.income,
           list_filter([((a.age - d.age) / s.age) ^ 2,
                        ((a.amount - d.amount) / s.amount) ^ 2,
                        ((a.debt_ratio - d.debt_ratio) / s.debt_ratio) ^ 2], lambda gap: isfinite(gap)) AS gaps
    FROM arrivals a, loans d, scales s
    WHERE isfinite(d.income) AND NOT coalesce(isfinite(a.income), false)
),
nearest AS (
    SELECT * FROM pairs WHERE len(gaps) > 0
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(sqrt(3 * list_avg(gaps)), 9), donor) <= 3
),
fills AS (SELECT row_id, avg(income) AS fill FROM nearest GROUP BY row_id)
SELECT row_id,
       coalesce(CASE WHEN isfinite(a.income) THEN a.income::DOUBLE END, fill,
                (SELECT avg(income) FROM loans WHERE isfinite(income))) AS income,
       CASE WHEN isfinite(a.income) THEN 'own' WHEN fill IS NOT NULL THEN 'neighbours' ELSE 'mean' END AS source
FROM arrivals a LEFT JOIN fills USING (row_id)
