SELECT * FROM retail_sales
