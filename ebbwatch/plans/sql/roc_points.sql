WITH scored AS (
    SELECT * FROM scored_rows WHERE NOT isnan(score)
), points AS (
    SELECT model_name, score AS threshold, (sum(churned) OVER higher)::BIGINT AS true_positives,
           (sum(1 - churned) OVER higher)::BIGINT AS false_positives
    FROM scored
    WINDOW higher AS (PARTITION BY model_name ORDER BY score DESC)
    UNION
    SELECT model_name, NULL, 0, 0 FROM scored
)
SELECT *, true_positives / nullif(max(true_positives) OVER (PARTITION BY model_name), 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY model_name), 0) AS fpr
FROM points
