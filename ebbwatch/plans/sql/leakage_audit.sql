WITH ranked AS (
    SELECT feature, status = 'Churned' AS is_churned,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
    FROM store_values
    WHERE value IS NOT NULL
), areas AS (
    SELECT feature, count(*) FILTER (is_churned) AS churned_rows,
           (sum(midrank) FILTER (is_churned) - churned_rows * (churned_rows + 1) / 2)
               / nullif(churned_rows * (count(*) - churned_rows), 0) AS roc_auc
    FROM ranked
    GROUP BY feature
)
SELECT feature, roc_auc, greatest(roc_auc, 1 - roc_auc) AS separation,
       feature NOT IN ('recency_days', 'r_score', 'rfm_total_score', 'spend_last_90d', 'spend_prev_90d')
           AS is_model_feature,
       coalesce(separation >= 0.9, false) AS is_suspect,
       row_number() OVER (ORDER BY round(separation, 9) DESC NULLS LAST, feature)::INT AS place
FROM areas
WHERE feature != 'churned'
