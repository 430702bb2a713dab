SELECT store_id, product_id, product_name, (dense_rank() OVER (ORDER BY store_id))::INT AS store_position,
       (dense_rank() OVER (PARTITION BY store_id ORDER BY product_id))::INT AS product_position
FROM (SELECT DISTINCT store_id, product_id FROM retail_sales)
JOIN (SELECT DISTINCT product_id, product_name FROM retail_sales) USING (product_id)
