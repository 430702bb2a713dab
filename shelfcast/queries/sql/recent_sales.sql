SELECT * FROM retail_sales WHERE sale_date >= $last_date - 30
