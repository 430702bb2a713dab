SELECT product_id, product_name, category, sum(units_sold)::DECIMAL(20, 2) AS units_last_30d,
       (rank() OVER (ORDER BY sum(units_sold) DESC NULLS LAST))::INT AS demand_rank
FROM $recent_sales
GROUP BY 1, 2, 3
