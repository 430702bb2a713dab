SELECT store_id, product_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category,
       forecast_date, forecast_units
FROM $newest_issue
