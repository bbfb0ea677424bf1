SELECT calendar_date, strftime(calendar_date, '%Y%m%d')::INTEGER AS date_key,
       year(calendar_date)::INTEGER AS year, quarter(calendar_date)::INTEGER AS quarter,
       month(calendar_date)::INTEGER AS month, monthname(calendar_date) AS month_name,
       strftime(calendar_date, '%Y-%m') AS year_month
FROM (
    SELECT order_purchase_date::DATE AS calendar_date FROM staged_orders WHERE failure_reasons = ''
    UNION
    SELECT return_date FROM staged_returns WHERE failure_reasons = ''
)
