SELECT * FROM $plans QUALIFY issue_date = max(issue_date) OVER (PARTITION BY store_id, product_id)
