SELECT sale_date, store_id, product_id, sum(units_sold)::DECIMAL(20, 2) AS units_sold,
       sum(revenue_inr)::DECIMAL(24, 2) AS revenue_inr, bool_or(on_promotion) AS on_promotion,
       bool_or(stockout_flag) AS stockout_flag, sum(copies)::BIGINT AS source_rows,
       source_rows - count(*) AS repeats_dropped,
       count(DISTINCT [store_name, region, product_name, category]) > 1 AS label_conflict
FROM (SELECT *, count(*) AS copies FROM retail_sales GROUP BY ALL)
GROUP BY 1, 2, 3
