WITH classes AS (
    SELECT model_name, if(label = 1, 'Churned', 'Active') AS class_name,
           coalesce(avg((churned = label)::INT) FILTER (prediction = label), 0) AS "precision",
           coalesce(avg((prediction = label)::INT) FILTER (churned = label), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (churned = label) AS support, avg((churned = prediction)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS label FROM scored_rows)
    GROUP BY model_name, label
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
