SELECT distributor_id, count(DISTINCT upper(stock_code)) AS unique_skus,
       count(DISTINCT left(upper(stock_code), 2)) AS product_categories
FROM order_lines
GROUP BY distributor_id
