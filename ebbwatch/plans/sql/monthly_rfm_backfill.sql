SELECT snapshot_date, distributor_id, (snapshot_date - max(order_date))::INT AS recency_days,
       count(DISTINCT invoice_no) AS frequency, sum(order_value)::DECIMAL(18, 2) AS monetary,
       if(recency_days > 90, 1, 0) AS churned
FROM order_summary
JOIN (SELECT DISTINCT last_day(order_date) + 1 AS snapshot_date FROM order_summary) ON order_date < snapshot_date
GROUP BY snapshot_date, distributor_id
