SELECT sale_date, store_id, product_id, product_name, category, units_sold, split
FROM $eligible_series WHERE split IS NOT NULL
