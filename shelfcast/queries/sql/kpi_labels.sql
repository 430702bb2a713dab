SELECT revenue_label, units_label, error_label, stockout_label FROM $dashboard_refresh
