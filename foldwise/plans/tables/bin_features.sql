-- New loans in five training bins, by quantile and by equal width.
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
    SELECT column_name, min(x) AS low, max(x) AS high, quantile_cont(x, [0.2, 0.4, 0.6, 0.8]) AS cuts
    FROM train WHERE x IS NOT NULL GROUP BY column_name
),
edges AS (
    SELECT *, list_distinct([round(c, 6) FOR c IN cuts]) AS by_quantile,
           list_distinct([round(low + i * (high - low) / 5, 6) FOR i IN [1, 2, 3, 4]]) AS by_width
    FROM learned
)
SELECT row_id, a.column_name,
       len([e FOR e IN by_quantile IF low < e AND e < high AND e <= x])::INT AS quantile_bin,
       len([e FOR e IN by_width IF low < e AND e < high AND e <= x])::INT AS width_bin
FROM arrived a LEFT JOIN edges ON a.column_name = edges.column_name AND x IS NOT NULL
