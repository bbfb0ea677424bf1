SELECT order_id, product_id, sales_amount, quantity, discount, profit, profit_missing_flag
FROM conform_transactions
