SELECT vendor_id, vendor_name, sold::DOUBLE AS vendor_gross_sales,
       coalesce(refunded, 0)::DOUBLE AS vendor_refunds,
       CASE WHEN sold > 0 THEN (coalesce(refunded, 0) * 1000000)::DOUBLE / (sold * 1000000)::DOUBLE
       END AS refund_to_sales_ratio
FROM (SELECT vendor_id, sum(sales_amount) AS sold FROM decimal_sales GROUP BY ALL)
LEFT JOIN (SELECT vendor_id, sum(refund_amount) AS refunded FROM decimal_returns GROUP BY ALL)
    USING (vendor_id)
LEFT JOIN dim_vendor USING (vendor_id)
