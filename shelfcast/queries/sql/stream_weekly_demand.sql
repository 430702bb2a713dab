SELECT store_id, product_id, date_trunc('week', sale_date)::DATE AS week_start, count(*) AS distinct_rows,
       sum(units_sold)::DECIMAL(20, 2) AS weekly_units, sum(revenue_inr)::DECIMAL(24, 2) AS weekly_revenue
FROM (SELECT DISTINCT * FROM retail_sales)
GROUP BY ALL
