SELECT issue_date, store_id, product_id, product_name, category,
       round_even((10 * total)::BIGINT / known, 0) / 10 AS avg_forecast_daily_units,
       quantity AS recommended_reorder_qty,
       peak_demand_date, peak_demand_units,
       'Reorder ~' || quantity || ' units before ' || deadline || ' to cover lead time + safety stock.' AS action
FROM $plans
JOIN $peak_demand USING (issue_date, store_id, product_id)
JOIN (FROM $plan_rows WHERE step = 1) USING (issue_date, store_id, product_id)
