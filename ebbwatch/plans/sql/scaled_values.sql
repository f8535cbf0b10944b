-- The standardized features of all complete rows, one value per row.
WITH plain AS (
    SELECT distributor_id, split_name, churned, unnest(names) AS feature, unnest(features) AS value
    FROM feature_vectors
    WHERE len([x FOR x IN features IF isfinite(x)]) = 11
), scaler AS (
    SELECT feature, favg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM plain
    WHERE split_name = 'train'
    GROUP BY feature
)
SELECT distributor_id, split_name, churned, feature, (value - mean) / deviation AS z
FROM plain JOIN scaler USING (feature)
