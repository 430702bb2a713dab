SELECT *
FROM (
    SELECT 'sales' AS source, store_id, product_id, sale_date AS day, NULL::DATE AS issue_date,
           units_sold::DECIMAL(20, 2) AS units
    FROM retail_sales
    UNION ALL
    SELECT 'forecast', store_id, product_id, forecast_date, issue_date, forecast_units FROM planner_forecasts
)
SEMI JOIN (SELECT store_id, product_id FROM retail_sales ORDER BY 1, 2 LIMIT 1) USING (store_id, product_id)
