SELECT *, 'Actual' AS type FROM $recent_actuals
UNION ALL
SELECT store_id, product_id, forecast_date, forecast_units, 'Forecast' FROM $newest_issue
