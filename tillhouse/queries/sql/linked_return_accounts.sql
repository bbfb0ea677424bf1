WITH RECURSIVE links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM dim_customer a
    JOIN dim_customer b ON lower(a.customer_email) = lower(b.customer_email)
    WHERE lower(a.customer_email) <> 'missing_email'
    UNION
    SELECT a.customer_id, b.customer_id
    FROM dim_customer a
    JOIN dim_customer b USING (customer_name, postal_code)
    WHERE trim(customer_name, ' ') <> '' AND trim(postal_code, ' ') <> ''
), reachable AS (
    SELECT one, other FROM links WHERE one <> other
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
), members AS (
    SELECT one AS customer_id, min(other) AS group_id FROM reachable GROUP BY one
)
SELECT customer_id, totals.*
FROM members
JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(order_id) AS group_returns,
           coalesce(sum(refund_amount), 0)::DOUBLE AS group_refunds,
           count(DISTINCT region_key) AS group_regions
    FROM members LEFT JOIN decimal_returns USING (customer_id)
    GROUP BY group_id
) AS totals USING (group_id)
