SELECT f.*, d.units
FROM (SELECT DISTINCT * FROM planner_forecasts WHERE forecast_units IS NOT NULL) f
JOIN $series_days d ON (f.store_id, f.product_id, f.forecast_date) = (d.store_id, d.product_id, d.sale_date)
