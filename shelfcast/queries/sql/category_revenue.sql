SELECT category, sum(revenue_inr)::DECIMAL(24, 2) AS revenue_inr,
       sum(revenue_inr) / (SELECT nullif(sum(revenue_inr), 0) FROM retail_sales) AS share
FROM retail_sales
GROUP BY category
