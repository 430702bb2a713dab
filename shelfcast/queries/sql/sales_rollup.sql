SELECT level, date_trunc('month', sale_date)::DATE AS month_start,
       CASE WHEN level LIKE 'region%' THEN region END AS region,
       CASE WHEN level LIKE 'store%' THEN store_id END AS store_id,
       CASE WHEN level LIKE '%category' THEN category END AS category,
       sum(units_sold)::DECIMAL(20, 2) AS total_units, sum(revenue_inr)::DECIMAL(24, 2) AS total_revenue,
       count(*) FILTER (stockout_flag) AS stockout_days, count(DISTINCT product_id) AS product_count
FROM (SELECT *, unnest(['chain', 'region', 'store', 'category', 'region_category', 'store_category']) AS level
    FROM retail_sales)
GROUP BY 1, 2, 3, 4, 5
