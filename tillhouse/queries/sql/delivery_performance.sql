SELECT vendor_id, ship_mode, strftime(bought, '%Y-%m') AS year_month,
       count(*) AS order_rows,
       count(*) FILTER (carrier_delay_flag) AS not_picked_count,
       count(*) FILTER (customer_delay_flag) AS not_delivered_count,
       count(lead_hours) AS timed_count,
       avg(lead_hours) AS mean_hours,
       list(lead_hours ORDER BY lead_hours NULLS LAST)[(count(lead_hours) + 1) // 2] AS median_hours,
       list(lead_hours ORDER BY lead_hours NULLS LAST)[(9 * count(lead_hours) + 9) // 10] AS p90_hours,
       count(lead_hours) FILTER (promised IS NOT NULL) AS promised_count,
       count(lead_hours) FILTER (delivered::DATE > promised::DATE) AS late_count,
       late_count / nullif(promised_count, 0) AS late_rate
FROM (SELECT *,
             make_timestamp(epoch_us(order_purchase_date)) AS bought,
             make_timestamp(epoch_us(order_delivered_customer_date)) AS delivered,
             make_timestamp(epoch_us(order_estimated_delivery_date)) AS promised,
             if(delivered >= bought, (epoch(delivered) - epoch(bought)) / 3600, NULL) AS lead_hours
      FROM conform_orders
      WHERE failure_reasons = '')
GROUP BY 1, 2, 3
