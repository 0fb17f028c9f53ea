-- The log odds of default under Gaussian and Bernoulli naive Bayes.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
labelled AS (SELECT *, (defaulted = 'yes')::INT AS label FROM loans WHERE defaulted IN ('no', 'yes')),
train AS (
    SELECT row_id, label, column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                         'amount_gross', 'debt_ratio', 'on_time_pct', 'balance']) AS column_name,
                 unnest([age, term_months, dependents, bureau_score, income, amount, amount_gross,
                         debt_ratio, on_time_pct, balance]::DOUBLE[]) AS raw
          FROM labelled)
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
medians AS (SELECT column_name, coalesce(median(x), 0) AS fill FROM train GROUP BY column_name),
learned AS (
    SELECT column_name, fill, avg(coalesce(x, fill)) AS centre,
           coalesce(nullif(stddev_pop(coalesce(x, fill)), 0), 1) AS spread
    FROM train JOIN medians USING (column_name) GROUP BY column_name, fill
),
known AS (SELECT *, (coalesce(x, fill) - centre) / spread AS z FROM train JOIN learned USING (column_name)),
asked AS (SELECT *, (coalesce(x, fill) - centre) / spread AS z FROM arrived JOIN learned USING (column_name)),
classes AS (
    SELECT column_name, 2 * label - 1 AS side, avg(z) AS mean, var_pop(z) + 1e-9 AS variance,
           (count(*) FILTER (z > 0) + 1) / (count(*) + 2) AS p_on
    FROM known GROUP BY column_name, label
),
terms AS (
    SELECT row_id, sum(-side * (ln(variance) + (z - mean) ^ 2 / variance) / 2) AS gaussian,
           sum(side * ln(if(z > 0, p_on, 1 - p_on))) AS bernoulli
    FROM asked JOIN classes USING (column_name) GROUP BY row_id, column_name
),
evidence AS (SELECT row_id, sum(gaussian) AS gaussian, sum(bernoulli) AS bernoulli FROM terms GROUP BY row_id),
odds AS (
    SELECT row_id, kind, weight + (SELECT ln(sum(label) / sum(1 - label)) FROM labelled) AS log_odds
    FROM (UNPIVOT evidence ON gaussian, bernoulli INTO NAME kind VALUE weight)
)
SELECT *, if(log_odds >= 0, 'yes', 'no') AS prediction FROM odds
