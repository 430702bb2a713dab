SELECT forecast_date AS sale_date, store_id, product_id, issue_date, forecast_units,
       units::DECIMAL(20, 2) AS actual_units,
       CASE WHEN units > 2 * forecast_units THEN 'above' WHEN 5 * units < 2 * forecast_units THEN 'below'
           ELSE 'on_track' END AS status
FROM $forecast_pairs
WHERE issue_date < forecast_date
QUALIFY issue_date = max(issue_date) OVER (PARTITION BY store_id, product_id, forecast_date)
