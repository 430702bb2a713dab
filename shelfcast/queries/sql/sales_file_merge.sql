WITH winners AS (
    SELECT * EXCLUDE (line_no, received_at, line)
    FROM $sales_conform JOIN sales_csv_lines USING (file_id, line_no)
    QUALIFY file_id = first(file_id) OVER (PARTITION BY sale_date, store_id, product_id
        ORDER BY received_at DESC, file_id DESC)
)
SELECT * FROM retail_sales ANTI JOIN winners USING (sale_date, store_id, product_id)
UNION ALL BY NAME
SELECT * FROM winners
