SELECT round(100 * sum(vendor_refunds) / nullif(sum(vendor_gross_sales), 0), 2)
           AS portfolio_refund_rate_pct,
       count(*) FILTER (is_high_risk) AS high_risk_vendor_count_20pct_plus,
       first(vendor_name ORDER BY refund_rank) FILTER (refund_to_sales_pct IS NOT NULL)
           AS worst_vendor_name,
       round(max(refund_to_sales_pct)::DECIMAL(38, 8), 2)::DOUBLE AS worst_vendor_refund_rate_pct
FROM vendor_refund_ranking
