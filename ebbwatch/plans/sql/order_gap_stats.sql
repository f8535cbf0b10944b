SELECT distributor_id, count(gap_days) AS gap_count,
       coalesce((200 * sum(gap_days) + gap_count) // nullif(2 * gap_count, 0), 0)::BIGINT * 0.01 AS avg_order_gap_days,
       round(coalesce(stddev_pop(gap_days), 0)::DECIMAL(18, 10), 2)::DOUBLE AS order_gap_std
FROM order_gaps
GROUP BY distributor_id
