SELECT issue_date, store_id, product_id, lead_units AS lead_time_units, deadline AS reorder_before FROM $plans
