SELECT count(*) AS distributor_count,
       round(avg(recency_days)::DECIMAL(28, 9), 1) AS avg_recency,
       round(avg(frequency)::DECIMAL(28, 9), 1) AS avg_frequency,
       round(avg(monetary)::DECIMAL(28, 9), 2) AS avg_monetary,
       round(avg(order_gap_std)::DECIMAL(28, 9), 2) AS avg_gap_std,
       round(avg(unique_skus)::DECIMAL(28, 9), 1) AS avg_skus,
       round(avg(spend_trend_pct)::DECIMAL(28, 12), 4) AS avg_spend_trend,
       count(*) - count(recency_days) AS null_recency, count(*) - count(frequency) AS null_frequency,
       count(*) - count(monetary) AS null_monetary, count(*) - count(churned) AS null_label
FROM distributor_features
