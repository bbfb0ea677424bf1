SELECT row_number() OVER (
           ORDER BY refund_to_sales_ratio DESC NULLS LAST, vendor_id, vendor_name NULLS FIRST
       )::INTEGER AS refund_rank,
       vendor_id, vendor_name, vendor_gross_sales, vendor_refunds,
       100 * refund_to_sales_ratio AS refund_to_sales_pct,
       coalesce(refund_to_sales_ratio >= 0.2, false) AS is_high_risk
FROM agg_vendor_return_rate
