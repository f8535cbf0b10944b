-- The numeric columns of the feature store, one value per row, with each column's position.
WITH names AS (
    SELECT ['recency_days', 'frequency', 'monetary', 'avg_order_value', 'order_gap_std', 'avg_order_gap_days',
            'unique_skus', 'product_categories', 'spend_last_90d', 'spend_prev_90d', 'spend_trend_pct',
            'customer_lifespan_days', 'r_score', 'f_score', 'm_score', 'rfm_total_score', 'churned'] AS names
), wide AS (
    SELECT distributor_id, if(churned = 1, 'Churned', 'Active') AS status,
           COLUMNS(* EXCLUDE (distributor_id, rfm_segment))::DECIMAL(22, 4)
    FROM feature_store
)
SELECT *, list_position((SELECT names FROM names), feature) AS position
FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (distributor_id, status))))
