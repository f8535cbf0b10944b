SELECT if(churned = 1, 'Churned', 'Active') AS status, feature, count(*) AS class_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior, avg(z) AS scaled_mean
FROM scaled_values
WHERE split_name = 'train'
GROUP BY churned, feature
