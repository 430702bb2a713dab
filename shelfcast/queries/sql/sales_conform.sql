SELECT file_id, line_no, try_cast(sale_date AS DATE) AS sale_date, store_id, store_name, region, product_id,
       product_name, category, try_cast(units_sold AS DECIMAL(10, 2)) AS units_sold, on_promotion = '1' AS on_promotion,
       stockout_flag = '1' AS stockout_flag, try_cast(unit_price_inr AS DECIMAL(10, 2)) AS unit_price_inr,
       try_cast(revenue_inr AS DECIMAL(14, 2)) AS revenue_inr
FROM $sales_csv_scan ANTI JOIN $sales_violations USING (file_id, line_no)
