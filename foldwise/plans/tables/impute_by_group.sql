-- Unknown bureau scores replaced by the employer's median, or by the overall one.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
known AS (SELECT employer, bureau_score::DOUBLE AS score FROM loans WHERE bureau_score <> 0),
medians AS (
    SELECT employer, ceil(median(score)) AS fill FROM known
    WHERE employer NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA') GROUP BY employer
)
SELECT row_id,
       coalesce(nullif(a.bureau_score, 0), fill, (SELECT ceil(median(score)) FROM known))::INT AS bureau_score,
       CASE WHEN a.bureau_score <> 0 THEN 'own' WHEN fill IS NOT NULL THEN 'group' ELSE 'overall' END AS source
FROM arrivals a LEFT JOIN medians USING (employer)
