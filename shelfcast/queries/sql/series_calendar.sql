WITH calendar AS (
    SELECT *, unnest(generate_series($first_date, $last_date, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT DISTINCT store_id, product_id FROM retail_sales)
), observed AS (
    SELECT sale_date, store_id, product_id, sum(units_sold) AS units, sum(revenue_inr) AS revenue,
           max(on_promotion::INT) AS promotion, max(stockout_flag::INT) AS stockout, true AS seen
    FROM retail_sales
    GROUP BY 1, 2, 3
)
SELECT sale_date, store_id, product_id, product_name, category, if(seen, units, 0)::DECIMAL(20, 2) AS total_units,
       if(seen, revenue, 0)::DECIMAL(24, 2) AS total_revenue, if(seen, promotion, 0) AS had_promotion,
       if(seen, stockout, 0) AS had_stockout, seen IS NOT NULL AS is_observed
FROM calendar LEFT JOIN observed USING (sale_date, store_id, product_id) LEFT JOIN product_master USING (product_id)
