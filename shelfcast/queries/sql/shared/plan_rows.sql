-- The distinct rows of each plan that has any units, numbered by date.
SELECT *, row_number() OVER (PARTITION BY issue_date, store_id, product_id ORDER BY forecast_date) AS step
FROM (SELECT DISTINCT * FROM planner_forecasts)
QUALIFY count(forecast_units) OVER (PARTITION BY issue_date, store_id, product_id) > 0
