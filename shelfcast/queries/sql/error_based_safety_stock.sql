WITH errors AS (
    SELECT store_id, product_id, count(*) AS plans, sqrt(avg(pow(actual_units - lead_units, 2))) AS rmse
    FROM $reorder_coverage JOIN $plans USING (issue_date, store_id, product_id)
    GROUP BY 1, 2
)
SELECT errors.*, 1.645 * rmse AS safety_stock, 3 * total / known AS fixed_rule_stock
FROM errors JOIN $current_plans USING (store_id, product_id)
WHERE plans >= 3
