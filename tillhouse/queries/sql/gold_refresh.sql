SELECT * FROM (
    SELECT 'dim_region', count(*), NULL::DOUBLE FROM dim_region
    UNION ALL
    SELECT 'dim_date', count(*), NULL::DOUBLE FROM dim_date
    UNION ALL
    SELECT 'dim_customer', count(*), NULL::DOUBLE FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), NULL::DOUBLE FROM dim_product
    UNION ALL
    SELECT 'dim_vendor', count(*), NULL::DOUBLE FROM dim_vendor
    UNION ALL
    SELECT 'fact_sales', count(*), sum(sales_amount)
    FROM fact_sales
    UNION ALL
    SELECT 'fact_return', count(*), sum(refund_amount)
    FROM fact_return
    UNION ALL
    SELECT 'agg_monthly_revenue_by_region', count(*), sum(total_sales)
    FROM agg_monthly_revenue_by_region
    UNION ALL
    SELECT 'agg_customer_return_summary', count(*), sum(total_refund_amount)
    FROM agg_customer_return_summary
    UNION ALL
    SELECT 'agg_vendor_return_rate', count(*), sum(vendor_gross_sales)
    FROM agg_vendor_return_rate
    UNION ALL
    SELECT 'agg_product_region_monthly', count(*), sum(total_sales)
    FROM agg_product_region_monthly
) AS stored (table_name, row_count, control_total)
