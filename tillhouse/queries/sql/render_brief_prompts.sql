SELECT p.customer_id, p.customer_name, p.customer_email, p.customer_segment, p.region_name,
       concat_ws(chr(10),
           'Review this returns profile.',
           'customer_id: ' || p.customer_id,
           'customer_name: ' || coalesce(p.customer_name, 'unknown'),
           'customer_email: ' || p.customer_email,
           'customer_segment: ' || p.customer_segment,
           'region_name: ' || coalesce(p.region_name, 'unknown'),
           'total_returns: ' || total_returns,
           'total_return_value: ' || total_return_value::DECIMAL(24, 2),
           'avg_return_value: ' || avg_return_value::DECIMAL(24, 2),
           'rejected_returns: ' || rejected_returns,
           'approved_returns: ' || approved_returns,
           'rejected_ratio: ' || round(rejected_ratio::DECIMAL(24, 12), 4),
           'unmatched_returns: ' || unmatched_returns,
           'unmatched_ratio: ' || round(unmatched_ratio::DECIMAL(24, 12), 4),
           'distinct_return_regions: ' || distinct_return_regions,
           'top_return_reason: ' || top_return_reason,
           'top_reason_share: ' || round(top_reason_share::DECIMAL(24, 12), 4),
           'anomaly_score: ' || anomaly_score,
           'rules_violated: ' || rules_violated
       ) AS prompt
FROM customer_return_profile p
JOIN return_risk_scores s
  ON p.customer_id = s.customer_id
 AND p.customer_name IS NOT DISTINCT FROM s.customer_name
 AND p.customer_email = s.customer_email
 AND p.customer_segment = s.customer_segment
 AND p.region_name IS NOT DISTINCT FROM s.region_name
WHERE is_flagged
