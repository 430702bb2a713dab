SELECT * FROM retail_sales ANTI JOIN sales_corrections USING (sale_date, store_id, product_id)
UNION ALL BY NAME
SELECT * EXCLUDE (corrected_at, is_void)
FROM sales_corrections
QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id
    ORDER BY corrected_at DESC, correction_id DESC) = 1
    AND NOT is_void
