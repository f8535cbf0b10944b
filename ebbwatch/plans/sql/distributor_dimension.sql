WITH countries AS (
    SELECT distributor_id, country, count(*) AS lines FROM clean_transactions WHERE country IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT distributor_id, first(country ORDER BY lines DESC, country) AS country FROM countries GROUP BY ALL
), priced AS (
    SELECT * EXCLUDE (country), try_cast(unit_price::VARCHAR AS DECIMAL(28, 12)) AS price FROM clean_transactions
)
SELECT distributor_id, country, min(invoice_date)::DATE AS first_seen_date, max(invoice_date)::DATE AS last_seen_date,
       count(DISTINCT invoice_no) AS total_orders,
       if(count(price) = count(*), try_cast(round(sum(quantity * price), 2) AS DECIMAL(18, 2)), NULL) AS total_revenue
FROM priced LEFT JOIN usual USING (distributor_id)
GROUP BY ALL
