SELECT m.category, (forecast_date - issue_date)::INT AS days_ahead, count(*) AS pairs,
       avg(abs(forecast_units - units)) AS mae,
       avg(forecast_units - units) AS bias, 100 * mae / greatest(avg(units), 0.000001) AS mae_pct
FROM $forecast_pairs LEFT JOIN product_master m USING (product_id)
GROUP BY 1, 2
