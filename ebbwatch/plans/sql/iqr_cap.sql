WITH quartiles AS (
    SELECT feature, quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.75) AS q3
    FROM store_values
    GROUP BY feature
), capped AS (
    SELECT distributor_id, feature,
           if(value IS NULL, NULL, least(greatest(value, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) AS capped
    FROM store_values JOIN quartiles USING (feature)
)
SELECT *
FROM capped PIVOT (
    first(capped) FOR feature
    IN ('monetary', 'avg_order_value', 'frequency', 'unique_skus', 'customer_lifespan_days', 'spend_trend_pct')
)
