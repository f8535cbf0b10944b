-- The Mann-Whitney statistic, from the mean ranks of the churned rows.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM (SELECT model_name, churned, if(isnan(score), NULL, score) AS score FROM scored_rows)
)
SELECT model_name, count(score) FILTER (churned = 1) AS churned_rows, count(score) FILTER (churned = 0) AS active_rows,
       count(*) - count(score) AS unscored_rows,
       (sum(midrank) FILTER (churned = 1 AND score IS NOT NULL) - churned_rows * (churned_rows + 1) / 2)
           / nullif(churned_rows * active_rows, 0) AS roc_auc
FROM ranked
GROUP BY model_name
