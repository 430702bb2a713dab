SELECT issue_date, store_id, product_id, lead_units AS lead_time_units, 3 * total / known AS safety_stock,
       quantity AS recommended_reorder_qty
FROM $plans
