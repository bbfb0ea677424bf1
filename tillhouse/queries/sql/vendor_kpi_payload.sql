SELECT coalesce(round(sum(sold), 2), 0)::DOUBLE AS total_vendor_sales,
       coalesce(round(sum(refunded), 2), 0)::DOUBLE AS total_vendor_refunds,
       coalesce(round(100 * sum(refunded)::DOUBLE / greatest(sum(sold)::DOUBLE, 1e-9), 2), 0)
           AS portfolio_refund_rate_pct,
       count(*) AS vendor_count,
       count(*) FILTER (is_high_risk) AS high_risk_vendor_count_refund_rate_20pct_plus,
       first(struct_pack(vendor_id, vendor_name, refund_to_sales_pct) ORDER BY refund_rank)
           AS highest_return_rate_vendor,
       first(struct_pack(vendor_id, vendor_name, refund_to_sales_pct)
             ORDER BY exact_pct NULLS FIRST, refund_rank) AS lowest_return_rate_vendor,
       coalesce(list(struct_pack(vendor_id, vendor_name, refund_to_sales_pct, vendor_gross_sales,
                                 vendor_refunds) ORDER BY refund_rank)
                FILTER (refund_rank <= 5), []) AS top_5_highest_return_rate_vendors
FROM (
    SELECT refund_rank, vendor_id, vendor_name, is_high_risk, v.refund_to_sales_pct AS exact_pct,
           v.vendor_gross_sales::DECIMAL(24, 6) AS sold,
           v.vendor_refunds::DECIMAL(24, 6) AS refunded,
           round(sold, 2)::DOUBLE AS vendor_gross_sales,
           round(refunded, 2)::DOUBLE AS vendor_refunds,
           coalesce(round(exact_pct::DECIMAL(38, 8), 2), 0)::DOUBLE AS refund_to_sales_pct
    FROM vendor_refund_ranking v
)
