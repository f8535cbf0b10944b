SELECT (SELECT count(*) FROM distributors) AS distributor_rows, count(*) AS line_rows,
       count(DISTINCT distributor_id) AS buyer_count, (SELECT count(*) FROM order_summary) AS order_rows,
       min(invoice_date) AS first_invoice_at, max(invoice_date) AS last_invoice_at,
       max(invoice_date)::DATE + 1 AS snapshot_date
FROM order_lines
