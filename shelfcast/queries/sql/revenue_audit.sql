SELECT sale_date, store_id, product_id, s.units_sold, s.unit_price_inr, s.revenue_inr, computed_revenue,
       CASE WHEN computed_revenue IS NULL THEN 'not_computable' WHEN s.revenue_inr IS NULL THEN 'missing'
            WHEN s.revenue_inr = computed_revenue THEN 'ok' ELSE 'differs' END AS status
FROM retail_sales s
LEFT JOIN (SELECT DISTINCT units_sold, unit_price_inr, revenue_inr AS computed_revenue FROM $line_revenue)
    USING (units_sold, unit_price_inr)
