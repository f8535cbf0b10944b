SELECT country, row_number() OVER (PARTITION BY country ORDER BY monetary DESC, distributor_id)::INT AS place,
       distributor_id, monetary, frequency, recency_days, churned
FROM feature_store
LEFT JOIN distributors USING (distributor_id)
WHERE rfm_segment = 'At Risk'
QUALIFY place <= 20
