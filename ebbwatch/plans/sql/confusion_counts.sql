SELECT model_name, cell // 2 AS churned, cell % 2 AS prediction,
       count(*) FILTER (2 * scored.churned + scored.prediction = cell) AS row_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM scored_rows) AS scored
GROUP BY model_name, cell
