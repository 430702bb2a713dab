SELECT * EXCLUDE (rounded_mae_pct),
       '₹' || (round_even((100 * total_revenue)::HUGEINT / 1000000, 0)::BIGINT * 0.1) || 'L' AS revenue_label,
       format('{:,}', round_even(total_units::DOUBLE, 0)::BIGINT) AS units_label,
       rounded_mae_pct || '%' AS error_label,
       format('{:,}', stockout_days) AS stockout_label
FROM $sales_kpis
