WITH costs AS (
    SELECT model_name, threshold, max(true_positives) OVER (PARTITION BY model_name) - true_positives AS missed,
           false_positives AS false_alarms, 3 * missed + false_alarms AS cost
    FROM roc_points
)
SELECT * FROM costs QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, threshold DESC NULLS FIRST) = 1
