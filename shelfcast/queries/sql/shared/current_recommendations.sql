SELECT * EXCLUDE (issue_date) FROM $reorder_recommendations
QUALIFY issue_date = max(issue_date) OVER (PARTITION BY store_id, product_id)
