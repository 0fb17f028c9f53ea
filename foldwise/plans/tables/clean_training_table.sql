-- Labelled loans with at least 11 of 15 features, normalised and clipped.
WITH labelled AS (SELECT *, (defaulted = 'yes')::INT AS label FROM loans WHERE defaulted IN ('no', 'yes')),
normalised AS (
    SELECT row_id, age, term_months, dependents, nullif(bureau_score, 0) AS bureau_score,
           CASE WHEN isfinite(COLUMNS('^(income|amount.*|debt_ratio|on_time_pct|balance)$'))
                THEN COLUMNS('^(income|amount.*|debt_ratio|on_time_pct|balance)$') END,
           CASE WHEN COLUMNS('^(purpose|housing|savings|employer|sex)$')
                     NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN COLUMNS('^(purpose|housing|savings|employer|sex)$') END,
           label
    FROM labelled
)
SELECT row_id,
       if(abs(age) > 1000000, sign(age) * 1000000, age) AS age,
       if(abs(term_months) > 1000000, sign(term_months) * 1000000, term_months) AS term_months,
       if(abs(dependents) > 1000000, sign(dependents) * 1000000, dependents) AS dependents,
       if(abs(bureau_score) > 1000000, sign(bureau_score) * 1000000, bureau_score) AS bureau_score,
       if(abs(income) > 1000000, sign(income) * 1000000, income) AS income,
       if(abs(amount) > 1000000, sign(amount) * 1000000, amount) AS amount,
       if(abs(amount_gross) > 1000000, sign(amount_gross) * 1000000, amount_gross) AS amount_gross,
       if(abs(debt_ratio) > 1000000, sign(debt_ratio) * 1000000, debt_ratio) AS debt_ratio,
       if(abs(on_time_pct) > 1000000, sign(on_time_pct) * 1000000, on_time_pct) AS on_time_pct,
       if(abs(balance) > 1000000, sign(balance) * 1000000, balance) AS balance,
       purpose, housing, savings, employer, sex, label
FROM normalised
WHERE list_count([age, term_months, dependents, bureau_score, income, amount, amount_gross, debt_ratio,
                  on_time_pct, balance])
      + list_count([purpose, housing, savings, employer, sex]) >= 11
