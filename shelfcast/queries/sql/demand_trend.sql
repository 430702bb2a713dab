SELECT store_id, product_id, count(*) AS days, avg(units) AS mean_units,
       regr_slope(units, sale_date - DATE '2024-01-01') AS slope_per_day,
       CASE WHEN mean_units > 0 THEN slope_per_day / mean_units END AS daily_growth
FROM $series_days
GROUP BY 1, 2
HAVING count(*) >= 2
