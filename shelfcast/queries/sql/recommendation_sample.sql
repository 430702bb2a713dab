SELECT * FROM $current_recommendations ORDER BY store_id, product_id LIMIT 8
