-- The ten portfolio entries that size rules favour for each dataset.
WITH scored AS (
    SELECT dataset_id, name,
           (0.5 + if(n_samples < 1000 AND family IN ('logistic', 'knn'), 0.2, 0)
                - if(n_samples < 1000 AND family = 'boosting', 0.1, 0)
                + if(n_samples > 10000 AND family IN ('forest', 'boosting'), 0.2, 0)
                + if(n_features > 100 AND family = 'logistic', 0.15, 0)
                + if(isfinite(positive_share) AND positive_share NOT BETWEEN 0.3 AND 0.7
                     AND family IN ('tree', 'forest', 'boosting'), 0.1, 0))::DOUBLE AS score
    FROM bench_datasets JOIN portfolio
      ON coalesce(max_samples >= n_samples, true) AND coalesce(max_features >= n_features, true)
)
SELECT dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY score DESC, name))::INT AS position, name, score
FROM scored QUALIFY position <= 10
