SELECT store_id, product_id, forecast_date, issue_date, forecast_units,
       lead(forecast_units) OVER newest_first AS previous_units,
       (count(*) OVER day)::INT AS issues
FROM (SELECT DISTINCT * FROM planner_forecasts WHERE forecast_units IS NOT NULL)
WINDOW day AS (PARTITION BY store_id, product_id, forecast_date), newest_first AS (day ORDER BY issue_date DESC)
QUALIFY row_number() OVER newest_first = 1
