SELECT count(*) AS sales_rows, (SELECT count(*) FROM $daily_demand) AS daily_rows,
       count(DISTINCT store_id) AS store_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT (store_id, product_id)) AS series_count, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM retail_sales
