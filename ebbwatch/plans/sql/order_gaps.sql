SELECT distributor_id, invoice_no, order_date,
       lag(order_date) OVER (PARTITION BY distributor_id ORDER BY order_date NULLS FIRST, invoice_no NULLS FIRST)
           AS previous_order_date,
       (order_date - previous_order_date)::INT AS gap_days
FROM order_summary
