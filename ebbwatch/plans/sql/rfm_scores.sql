SELECT distributor_id, recency_days, frequency, monetary,
       ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, distributor_id)::INT AS r_score,
       ntile(5) OVER (ORDER BY frequency, distributor_id)::INT AS f_score,
       ntile(5) OVER (ORDER BY monetary, distributor_id)::INT AS m_score
FROM rfm_base
