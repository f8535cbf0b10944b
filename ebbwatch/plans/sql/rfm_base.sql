-- DuckDB divides decimals as doubles, so here and elsewhere quotients are rounded in whole numbers.
SELECT distributor_id, min(age) AS recency_days, count(DISTINCT invoice_no) AS frequency,
       sum(order_value)::DECIMAL(18, 2) AS monetary,
       (sign(monetary) * (((abs(monetary) * 200)::HUGEINT + count(*)) // (2 * count(*))))::BIGINT * 0.01
           AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       max(age) - min(age) AS customer_lifespan_days, if(min(age) > 90, 1, 0) AS churned
FROM aged_orders
GROUP BY distributor_id
