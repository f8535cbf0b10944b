SELECT distributor_id, sum(term ORDER BY tree_no) AS margin, 1 / (1 + exp(-margin)) AS score,
       (margin > 0)::INT AS prediction
FROM leaves_reached
GROUP BY distributor_id
