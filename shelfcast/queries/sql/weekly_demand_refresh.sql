WITH both_tables AS (
    SELECT *, false AS is_new FROM retail_sales UNION ALL BY NAME SELECT *, true AS is_new FROM $sales_upsert
), weeks AS (
    SELECT store_id, product_id, product_name, category, date_trunc('week', sale_date)::DATE AS week_start,
           CASE WHEN bool_and(is_new) THEN 'insert' WHEN NOT bool_or(is_new) THEN 'delete' ELSE 'update' END AS change,
           (sum(units_sold) FILTER (NOT is_new))::DECIMAL(20, 2) AS old_units,
           (sum(units_sold) FILTER (is_new))::DECIMAL(20, 2) AS new_units,
           (sum(revenue_inr) FILTER (NOT is_new))::DECIMAL(24, 2) AS old_revenue,
           (sum(revenue_inr) FILTER (is_new))::DECIMAL(24, 2) AS new_revenue
    FROM both_tables
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM weeks
WHERE change <> 'update' OR old_units IS DISTINCT FROM new_units OR old_revenue IS DISTINCT FROM new_revenue
