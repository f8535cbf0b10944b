WITH dated AS (
    SELECT distributor_id, date_trunc('month', invoice_date)::DATE AS month, quantity * unit_price AS revenue,
           min(month) OVER (PARTITION BY distributor_id) AS cohort_month
    FROM order_lines
    WHERE invoice_date IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT distributor_id) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM dated)) + 1))::INT AS month_no
    FROM dated
    GROUP BY cohort_month
)
SELECT grid.cohort_month, month_no, cohort_size, count(DISTINCT distributor_id) AS ordering_count,
       ordering_count / cohort_size AS retention_rate, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM grid
LEFT JOIN dated ON dated.cohort_month = grid.cohort_month AND month = grid.cohort_month + to_months(month_no)
GROUP BY grid.cohort_month, month_no, cohort_size
