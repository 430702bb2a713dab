SELECT store_id, product_id, max(sale_date) + unnest(range(1, 15))::INT AS forecast_date FROM retail_sales GROUP BY 1, 2
