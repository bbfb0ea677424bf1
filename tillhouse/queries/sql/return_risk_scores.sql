SELECT customer_id, customer_name, customer_email, customer_segment, region_name,
       top_return_reason, top_reason_count / total_returns AS top_reason_share,
       (unmatched_returns >= 1)::INTEGER AS r0_no_matching_order,
       (total_returns >= 4)::INTEGER AS r1_high_return_count,
       (total_return_value >= 1000)::INTEGER AS r2_high_total_value,
       (avg_return_value >= 200)::INTEGER AS r3_high_avg_refund,
       (2 * rejected_returns >= total_returns AND total_returns >= 4)::INTEGER
           AS r4_high_rejected_ratio,
       (distinct_return_regions >= 3)::INTEGER AS r5_cross_region,
       (10 * top_reason_count >= 7 * total_returns AND total_returns >= 5)::INTEGER
           AS r6_repeat_reason,
       25 * r0_no_matching_order
           + 15 * (r1_high_return_count + r2_high_total_value + r6_repeat_reason)
           + 10 * (r3_high_avg_refund + r4_high_rejected_ratio + r5_cross_region) AS anomaly_score,
       concat_ws(';',
           CASE r0_no_matching_order WHEN 1 THEN 'R0_no_matching_order' END,
           CASE r1_high_return_count WHEN 1 THEN 'R1_high_return_count' END,
           CASE r2_high_total_value WHEN 1 THEN 'R2_high_total_return_value' END,
           CASE r3_high_avg_refund WHEN 1 THEN 'R3_high_avg_refund' END,
           CASE r4_high_rejected_ratio WHEN 1 THEN 'R4_high_rejected_ratio' END,
           CASE r5_cross_region WHEN 1 THEN 'R5_cross_region_returns' END,
           CASE r6_repeat_reason WHEN 1 THEN 'R6_repeated_return_reason' END
       ) AS rules_violated,
       anomaly_score >= 40 AS is_flagged
FROM customer_return_profile
JOIN dominant_return_reason USING (customer_id)
