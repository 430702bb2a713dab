SELECT file_id, count(*) FILTER (line_no > 1 AND line <> '') AS records, count(sale_date) AS loaded,
       records - loaded AS quarantined, min(sale_date) AS first_date, max(sale_date) AS last_date,
       sum(units_sold)::DECIMAL(20, 2) AS total_units, sum(revenue_inr)::DECIMAL(24, 2) AS total_revenue
FROM sales_csv_lines LEFT JOIN $sales_conform USING (file_id, line_no)
GROUP BY file_id
