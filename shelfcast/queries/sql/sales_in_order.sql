SELECT *, row_number() OVER (
    ORDER BY sale_date, store_id, product_id, store_name NULLS FIRST, region NULLS FIRST, product_name NULLS FIRST,
             category NULLS FIRST, units_sold NULLS FIRST, on_promotion NULLS FIRST, stockout_flag NULLS FIRST,
             unit_price_inr NULLS FIRST, revenue_inr NULLS FIRST) AS position
FROM retail_sales
