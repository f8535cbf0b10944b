SELECT distributor_id, invoice_no, invoice_date::DATE AS order_date, count(*) AS line_items,
       sum(quantity)::BIGINT AS total_qty, sum(quantity * unit_price)::DECIMAL(18, 2) AS order_value,
       count(DISTINCT upper(stock_code)) AS unique_products
FROM order_lines
GROUP BY ALL
