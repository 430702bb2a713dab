SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category)
FROM $current_recommendations
