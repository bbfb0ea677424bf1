SELECT coalesce(sum(sales_amount), 0)::DOUBLE AS total_revenue,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       trunc(coalesce(sum(quantity), 0))::BIGINT AS total_quantity,
       round(coalesce(100 * total_profit / nullif(total_revenue, 0), 0)::DECIMAL(38, 10), 1)::DOUBLE
           AS profit_margin_pct,
       (SELECT if(sum(revenue) > 0, first(region_name ORDER BY revenue DESC, region_name), 'N/A')
        FROM dashboard_revenue_by_region) AS top_region,
       (SELECT if(sum(revenue) > 0, first(region_name ORDER BY revenue, region_name), 'N/A')
        FROM dashboard_revenue_by_region) AS weak_region,
       (SELECT count(*) FROM agg_customer_return_summary WHERE return_count >= 5)
           AS high_risk_customers,
       (SELECT count(region_name) FROM decimal_returns WHERE return_status = 'Pending')
           AS pending_returns
FROM decimal_sales
WHERE region_name IS NOT NULL
