WITH series AS (
    SELECT store_id, product_id, max(sale_date) + 1 AS forecast_date, avg(units_sold) AS mean,
           list(units_sold ORDER BY sale_date DESC, product_name DESC NULLS LAST, category DESC NULLS LAST) AS latest
    FROM $model_input
    GROUP BY 1, 2
)
SELECT store_id, product_id, forecast_date, forecast_date + 13 AS horizon_end, (isodow(forecast_date) - 1)::INT AS dow,
       month(forecast_date)::INT AS month, (isodow(forecast_date) > 5)::INT AS is_weekend, 0 AS on_promotion,
       coalesce(latest[7]::DOUBLE, mean) AS lag_7, coalesce(latest[14]::DOUBLE, mean) AS lag_14,
       list_avg(latest[1:7]) AS roll_7_mean, list_avg(latest[1:14]) AS roll_14_mean
FROM series
