-- Chi-square tests of the columns with few values; the tail is integrated by Simpson's rule.
WITH labelled AS (SELECT *, (defaulted = 'yes')::INT AS label FROM loans WHERE defaulted IN ('no', 'yes')),
cells AS (
    UNPIVOT (SELECT label, term_months::VARCHAR AS term_months, dependents::VARCHAR AS dependents,
                    has_phone::VARCHAR AS has_phone, purpose, housing, savings, employer, sex FROM labelled)
    ON COLUMNS(* EXCLUDE (label)) INTO NAME column_name VALUE category
),
counts AS (
    SELECT column_name, category, count(*) AS n_rows, sum(label) AS n_yes,
           (count(*) OVER w - 1)::INT AS dof, sum(sum(label)) OVER w / sum(count(*)) OVER w AS rate
    FROM cells WHERE category NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
    GROUP BY column_name, category WINDOW w AS (PARTITION BY column_name) QUALIFY dof BETWEEN 1 AND 9
),
gaps AS (SELECT *, greatest(abs(n_yes - n_rows * rate) - if(dof = 1, 0.5, 0), 0) AS gap FROM counts),
tested AS (
    SELECT *, if(rate IN (0, 1), 0, sum(gap ^ 2 / (n_rows * rate) + gap ^ 2 / (n_rows * (1 - rate)))
                                    OVER (PARTITION BY column_name)) AS chi2
    FROM gaps
),
tails AS (
    SELECT *, list_sum([if(i = 0, 1, 2 + 2 * (i % 2)) * (sqrt(chi2) + i / 1000) ^ (dof - 1)
                        * exp(-((sqrt(chi2) + i / 1000) ^ 2) / 2) FOR i IN range(12000)])
              / 3000 * 2 / (2 ^ (dof / 2) * gamma(dof / 2)) AS tail
    FROM tested
)
SELECT column_name, category, n_rows, n_yes / n_rows AS yes_share, chi2, dof, if(tail < 1e-9, 0, tail) AS p_value
FROM tails
