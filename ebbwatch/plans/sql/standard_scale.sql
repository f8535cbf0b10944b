SELECT *
FROM (SELECT * REPLACE ('z_' || feature AS feature) FROM scaled_values) PIVOT (
    first(z) FOR feature IN (
        'z_frequency', 'z_monetary', 'z_avg_order_value', 'z_order_gap_std', 'z_avg_order_gap_days', 'z_unique_skus',
        'z_product_categories', 'z_spend_trend_pct', 'z_customer_lifespan_days', 'z_f_score', 'z_m_score'
    )
)
