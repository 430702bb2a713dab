SELECT store_id, product_id, sale_date AS day, sum(units_sold)::DECIMAL(20, 2) AS units
FROM retail_sales
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date DESC) <= 60
