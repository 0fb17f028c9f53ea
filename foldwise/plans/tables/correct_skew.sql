-- Strongly skewed features of new loans straightened by logarithms.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
train AS (
    SELECT column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                         'amount_gross', 'debt_ratio', 'on_time_pct', 'balance']) AS column_name,
                 unnest([age, term_months, dependents, bureau_score, income, amount, amount_gross,
                         debt_ratio, on_time_pct, balance]::DOUBLE[]) AS raw
          FROM loans)
),
arrived AS (
    SELECT row_id, column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                         'amount_gross', 'debt_ratio', 'on_time_pct', 'balance']) AS column_name,
                 unnest([age, term_months, dependents, bureau_score, income, amount, amount_gross,
                         debt_ratio, on_time_pct, balance]::DOUBLE[]) AS raw
          FROM arrivals)
),
learned AS (
    SELECT column_name, CASE WHEN min(x) < max(x) THEN skewness(x) END AS skew, max(x) AS high
    FROM train GROUP BY column_name
)
SELECT row_id, column_name, skew,
       CASE WHEN skew > 1 THEN 'log' WHEN skew < -1 THEN 'reflect' ELSE 'none' END AS rule,
       CASE WHEN x IS NULL OR rule = 'none' THEN x ELSE ln(1 + greatest(if(rule = 'log', x, high - x), 0)) END AS value
FROM arrived LEFT JOIN learned USING (column_name)
