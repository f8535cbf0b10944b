SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST)::INT AS place,
       country, count(*) AS distributor_count
FROM distributors
GROUP BY country
QUALIFY place <= 5
