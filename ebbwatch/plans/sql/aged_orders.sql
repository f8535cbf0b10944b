-- Every order with the days from it to the snapshot.
SELECT *, (max(order_date) OVER () + 1 - order_date)::INT AS age FROM order_summary
