SELECT store_id, product_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS daily_rows,
       count(units_sold + on_promotion + roll_14_mean) AS complete_rows, complete_rows >= 60 AS is_eligible
FROM $feature_table
GROUP BY 1, 2
