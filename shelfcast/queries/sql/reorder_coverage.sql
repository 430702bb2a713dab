SELECT issue_date, p.store_id, p.product_id, quantity, deadline,
       coalesce(sum(units_sold), 0)::DECIMAL(20, 2) AS actual_units,
       greatest(actual_units - quantity, 0)::DECIMAL(20, 2) AS shortfall, shortfall = 0 AS is_covered,
       coalesce(bool_or(stockout_flag), false) AS had_stockout
FROM $plans p
LEFT JOIN retail_sales s ON p.store_id = s.store_id AND p.product_id = s.product_id
    AND sale_date BETWEEN first_date AND deadline
WHERE deadline <= $last_date
GROUP BY 1, 2, 3, 4, 5
