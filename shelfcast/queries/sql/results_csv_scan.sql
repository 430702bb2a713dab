SELECT store_id, product_id, mae, avg_daily_units, mae_pct FROM $forecast_accuracy
