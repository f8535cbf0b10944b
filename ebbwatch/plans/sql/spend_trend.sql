WITH periods AS (
    SELECT distributor_id,
           coalesce(sum(order_value) FILTER (age <= 90), 0)::DECIMAL(18, 2) AS spend_last_90d,
           coalesce(sum(order_value) FILTER (age BETWEEN 91 AND 180), 0)::DECIMAL(18, 2) AS spend_prev_90d,
           ((spend_last_90d - spend_prev_90d) * 100)::HUGEINT AS change,
           nullif(spend_prev_90d * 100, 0)::HUGEINT AS base
    FROM aged_orders
    GROUP BY distributor_id
)
SELECT distributor_id, spend_last_90d, spend_prev_90d,
       coalesce(sign(change * base) * ((20000 * abs(change) + abs(base)) // abs(2 * base)), 0)::BIGINT * 0.0001
           AS spend_trend_pct
FROM periods
