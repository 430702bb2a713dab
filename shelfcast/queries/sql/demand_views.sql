SELECT 'vw_daily_demand' AS view_name, count(*) AS row_count, sum(total_units) AS units FROM $daily_demand
UNION ALL SELECT 'vw_weekly_demand', count(*), sum(weekly_units) FROM $weekly_demand
UNION ALL SELECT 'vw_product_velocity_30d', count(*), sum(units_last_30d) FROM $product_velocity
UNION ALL SELECT 'vw_demand_anomalies', count(*), sum(total_units) FROM $demand_anomalies
