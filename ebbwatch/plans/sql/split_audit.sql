SELECT split_name, count(*) AS row_count, sum(churned)::BIGINT AS churned_count,
       ((20000 * sum(churned) // count(*) + 1) // 2)::INT * 0.01 AS churn_rate_pct,
       feature, avg(z) AS scaled_mean, stddev_pop(z) AS scaled_deviation
FROM scaled_values
GROUP BY split_name, feature
