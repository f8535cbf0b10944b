WITH staged AS (
    SELECT *, (sum(term) OVER (PARTITION BY distributor_id ORDER BY tree_no) > 0)::INT AS prediction FROM leaves_reached
)
SELECT split_name, tree_no, count(*) AS row_count, count(*) FILTER (prediction != churned) AS wrong_rows,
       wrong_rows / row_count AS error_rate
FROM staged
GROUP BY split_name, tree_no
