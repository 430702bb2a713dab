SELECT coalesce(sum(revenue_inr), 0)::DECIMAL(24, 2) AS total_revenue,
       coalesce(sum(units_sold), 0)::DECIMAL(20, 2) AS total_units,
       (SELECT avg(mae_pct) FROM $forecast_accuracy) AS avg_mae_pct,
       (SELECT round_even(sum((10 * mae_pct)::HUGEINT) / count(*), 0)::BIGINT * 0.1
           FROM $forecast_accuracy) AS rounded_mae_pct,
       count(*) FILTER (stockout_flag) AS stockout_days
FROM retail_sales
