SELECT distributor_id, order_date AS last_order_date, order_date + 91 AS lapsed_on,
       lead(order_date) OVER (PARTITION BY distributor_id ORDER BY order_date) AS returned_on,
       coalesce(returned_on - order_date, age)::INT AS silent_days
FROM (SELECT DISTINCT distributor_id, order_date, age FROM aged_orders WHERE order_date IS NOT NULL)
QUALIFY silent_days > 90
