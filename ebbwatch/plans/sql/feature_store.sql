SELECT features.* EXCLUDE (first_order_date, last_order_date, churned), r_score, f_score, m_score,
       r_score + f_score + m_score AS rfm_total_score,
       CASE
           WHEN least(r_score, f_score, m_score) > 3 THEN 'Champions'
           WHEN least(r_score, f_score) > 2 THEN 'Loyal'
           WHEN r_score > 3 THEN 'New Distributor'
           WHEN f_score > 2 THEN 'At Risk'
           WHEN greatest(r_score, m_score) < 3 THEN 'Lost'
           ELSE 'Needs Attention'
       END AS rfm_segment,
       churned
FROM distributor_features AS features
JOIN rfm_scores USING (distributor_id)
