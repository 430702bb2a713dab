SELECT max(sale_date) FROM retail_sales
