WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, fold_no ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, fold_no, score) - 1) / 2 AS midrank
    FROM scored_rows
    WHERE NOT isnan(score)
), folds AS (
    SELECT model_name, (sum(midrank * churned) - sum(churned) * (sum(churned) + 1) / 2)
                       / nullif(sum(churned) * sum(1 - churned), 0) AS auc
    FROM ranked
    GROUP BY model_name, fold_no
), models AS (
    SELECT model_name, count(auc)::INT AS fold_count, avg(auc) AS cv_auc
    FROM (SELECT DISTINCT model_name FROM scored_rows) LEFT JOIN folds USING (model_name)
    GROUP BY model_name
)
SELECT *,
       cv_auc IS NOT NULL AND row_number() OVER (ORDER BY round(cv_auc, 9) DESC NULLS LAST, model_name) = 1 AS is_best
FROM models
