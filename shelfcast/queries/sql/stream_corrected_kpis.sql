SELECT store_id, count(*) AS sales_rows, coalesce(sum(units_sold), 0)::DECIMAL(20, 2) AS total_units,
       coalesce(sum(revenue_inr), 0)::DECIMAL(24, 2) AS total_revenue, count(*) FILTER (stockout_flag) AS stockout_days
FROM $sales_upsert
GROUP BY 1
