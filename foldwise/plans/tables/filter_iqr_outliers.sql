-- Every income judged against the interquartile fences.
WITH incomes AS (SELECT row_id, CASE WHEN isfinite(income) THEN income::DOUBLE END AS income FROM loans),
quartiles AS (
    SELECT *, quantile_cont(income, 0.25) OVER () AS q1, quantile_cont(income, 0.75) OVER () AS q3 FROM incomes
),
fenced AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM quartiles)
SELECT row_id, income,
       CASE WHEN income IS NULL THEN 'missing' WHEN income < lower_bound THEN 'low'
            WHEN income > upper_bound THEN 'high' ELSE 'kept' END AS verdict,
       lower_bound, upper_bound
FROM fenced
