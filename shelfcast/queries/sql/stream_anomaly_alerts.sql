SELECT * EXCLUDE (total_revenue, had_promotion, had_stockout) FROM $trailing_average WHERE kind IS NOT NULL
