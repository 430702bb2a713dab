SELECT issue_date, store_id, product_id, forecast_date AS peak_demand_date, forecast_units::DOUBLE AS peak_demand_units
FROM $plan_rows
QUALIFY row_number() OVER (PARTITION BY issue_date, store_id, product_id
    ORDER BY forecast_units DESC NULLS LAST, step) = 1
