SELECT sale_date, store_id, product_id, product_name, category,
       sum(units_sold)::DECIMAL(20, 2) AS total_units, sum(revenue_inr)::DECIMAL(24, 2) AS total_revenue,
       max(on_promotion::INT) AS had_promotion, max(stockout_flag::INT) AS had_stockout
FROM retail_sales
GROUP BY ALL
