SELECT min(sale_date) FROM retail_sales
