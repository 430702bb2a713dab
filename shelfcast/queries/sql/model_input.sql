SELECT sale_date, store_id, product_id, product_name, category, total_units AS units_sold, had_promotion AS on_promotion
FROM $daily_demand
