SELECT region, product_id, count(*) AS store_count, sum(quantity)::BIGINT AS total_quantity,
       min(deadline) AS order_before,
       sum(quantity * list_price_inr)::DECIMAL(30, 2) AS value_inr
FROM $current_plans LEFT JOIN store_master USING (store_id) LEFT JOIN product_master USING (product_id)
WHERE quantity > 0
GROUP BY 1, 2
