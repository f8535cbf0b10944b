WITH sides AS (
    SELECT *, false AS is_new FROM distributors
    UNION ALL BY NAME
    SELECT *, TIMESTAMPTZ '2011-12-01 00:00:00+00' AS created_at, true AS is_new FROM distributor_dimension
)
SELECT distributor_id, any_value(country ORDER BY is_new DESC) AS country,
       min(first_seen_date) AS first_seen_date, max(last_seen_date) AS last_seen_date,
       sum(total_orders)::BIGINT AS total_orders,
       try_cast(coalesce(sum(total_revenue), if(count(*) = 2, 0, NULL)) AS DECIMAL(18, 2)) AS total_revenue,
       first(created_at ORDER BY is_new) AS created_at,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_new) THEN 'inserted' ELSE 'unchanged' END AS change_kind
FROM sides
GROUP BY distributor_id
