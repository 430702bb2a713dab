WITH records AS (
    SELECT file_id, line_no, line,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){12}') AS is_well_formed
    FROM sales_csv_lines
    WHERE line_no > 1 AND line <> ''
), split AS (
    SELECT *, CASE WHEN is_well_formed THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) END AS f
    FROM records
)
SELECT file_id, line_no, is_well_formed, f[1] AS sale_date, f[2] AS store_id, f[3] AS store_name, f[4] AS region,
       f[5] AS product_id, f[6] AS product_name, f[7] AS category, f[8] AS units_sold, f[9] AS on_promotion,
       f[10] AS stockout_flag, f[11] AS unit_price_inr, f[12] AS revenue_inr
FROM split
