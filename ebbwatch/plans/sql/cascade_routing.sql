SELECT stage, count(score) AS distributor_count,
       ((2000 * count(score) // nullif(sum(count(score)) OVER (), 0) + 1) // 2)::INT * 0.1 AS pct
FROM (VALUES (1), (2)) AS stages(stage)
LEFT JOIN gaussian_nb ON stage = if(score > 0.2 AND score < 0.8, 2, 1)
GROUP BY stage
