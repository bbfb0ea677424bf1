SELECT 'vendor' AS doc_type, 'vendor::' || vendor_id AS doc_id, vendor_id AS entity_key,
       NULL::VARCHAR AS region_name, v.vendor_name, refund_to_sales_ratio
FROM dim_vendor v
LEFT JOIN agg_vendor_return_rate USING (vendor_id)
