SELECT store_id, product_id, issue_date, quantity AS recommended_reorder_qty,
       row_number() OVER (ORDER BY quantity DESC, store_id, product_id) AS position
FROM $current_plans
