WITH new_lines AS (
    SELECT *, coalesce(round(try_cast(unit_price::VARCHAR AS DECIMAL(28, 12)), 2), 10000000000) AS cents_price
    FROM clean_transactions
), breaches AS (
    SELECT 'distributor_key' AS rule_name,
           distributor_id IS NULL OR count(*) OVER (PARTITION BY distributor_id) > 1 AS is_broken
    FROM distributors
    UNION ALL SELECT 'line_key', id IS NULL OR count(*) OVER (PARTITION BY id) > 1 FROM order_lines
    UNION ALL SELECT 'line_parent', distributor_id NOT IN (SELECT distributor_id FROM distributors) FROM order_lines
    UNION ALL SELECT 'new_line_parent', distributor_id NOT IN (SELECT distributor_id FROM distributors) FROM new_lines
    UNION ALL SELECT 'invoice_no_width', length(invoice_no) > 20 FROM new_lines
    UNION ALL SELECT 'distributor_id_width', length(distributor_id) > 20 FROM new_lines
    UNION ALL SELECT 'stock_code_width', length(stock_code) > 20 FROM new_lines
    UNION ALL SELECT 'country_width', length(country) > 100 FROM new_lines
    UNION ALL SELECT 'unit_price_range', cents_price >= 100000000 FROM new_lines
    UNION ALL SELECT 'line_revenue_range', quantity * cents_price >= 10000000000 FROM new_lines
)
SELECT rule_name, count(*) AS rows_checked, count(*) FILTER (is_broken) AS violations FROM breaches GROUP BY ALL
