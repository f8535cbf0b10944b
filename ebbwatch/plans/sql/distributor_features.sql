SELECT distributor_id, recency_days, frequency, monetary, avg_order_value, order_gap_std, avg_order_gap_days,
       unique_skus, product_categories, spend_last_90d, spend_prev_90d, spend_trend_pct,
       first_order_date, last_order_date, customer_lifespan_days, churned
FROM rfm_base
JOIN order_gap_stats USING (distributor_id)
JOIN product_diversity USING (distributor_id)
JOIN spend_trend USING (distributor_id)
