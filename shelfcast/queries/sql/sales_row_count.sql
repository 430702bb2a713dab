SELECT count(*) AS sales_rows FROM retail_sales
