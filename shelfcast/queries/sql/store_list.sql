SELECT store_id, (row_number() OVER (ORDER BY store_id))::INT AS store_position FROM retail_sales GROUP BY store_id
