WITH periods AS (
    SELECT distributor_id, if(churned = 1, 'Churned', 'Active') AS status, last_order_date,
           unnest(generate_series(1, customer_lifespan_days // 30))::INT AS period_no
    FROM rfm_base
), filled AS (
    SELECT status, period_no, count(invoice_date) AS lines, sum(quantity * unit_price) AS spend,
           count(DISTINCT upper(stock_code)) AS skus
    FROM periods
    LEFT JOIN order_lines ON order_lines.distributor_id = periods.distributor_id
        AND last_order_date - invoice_date::DATE BETWEEN 30 * period_no - 29 AND 30 * period_no
    GROUP BY periods.distributor_id, status, period_no
)
SELECT status, period_no, count(*) AS distributor_count, count(*) FILTER (lines > 0) AS ordering_count,
       coalesce(sum(spend), 0)::DECIMAL(18, 2) AS total_spend, total_spend / distributor_count AS mean_spend,
       avg(skus) AS mean_skus
FROM filled
GROUP BY status, period_no
