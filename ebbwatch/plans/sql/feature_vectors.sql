-- The prepared rows with their features as one list, and the names that go with it.
SELECT distributor_id, split_name, churned,
       [frequency, monetary, avg_order_value, order_gap_std, avg_order_gap_days, unique_skus, product_categories,
        spend_trend_pct, customer_lifespan_days, f_score, m_score] AS features,
       ['frequency', 'monetary', 'avg_order_value', 'order_gap_std', 'avg_order_gap_days', 'unique_skus',
        'product_categories', 'spend_trend_pct', 'customer_lifespan_days', 'f_score', 'm_score'] AS names
FROM model_inputs
