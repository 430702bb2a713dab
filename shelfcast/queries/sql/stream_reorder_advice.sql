SELECT store_id, product_id, issue_date, plan_rows::INT AS plan_rows, quantity AS recommended_reorder_qty,
       deadline AS reorder_before
FROM $current_plans
