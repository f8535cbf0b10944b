WITH marked AS (
    SELECT CASE
        WHEN distributor_id IS NULL THEN 1
        WHEN invoice_no LIKE 'C%' THEN 2
        WHEN coalesce(quantity, 0) <= 0 THEN 3
        WHEN coalesce(unit_price, 0) <= 0 OR NOT isfinite(unit_price) THEN 4
        WHEN row_number() OVER (
            PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                         distributor_id, country
        ) > 1 THEN 5
        ELSE 6
    END AS removed_at
    FROM raw_lines
)
SELECT step_no, step_name, count(removed_at) AS rows_in,
       count(*) FILTER (removed_at = step_no) AS rows_removed, count(*) FILTER (removed_at > step_no) AS rows_out
FROM (VALUES (1, 'anonymous'), (2, 'cancelled'), (3, 'bad_quantity'), (4, 'bad_price'), (5, 'repeated'))
    AS steps(step_no, step_name)
LEFT JOIN marked ON removed_at >= step_no
GROUP BY ALL
