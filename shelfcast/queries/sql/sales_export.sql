WITH fields AS (
    SELECT sale_date, store_id, product_id,
           [sale_date::TEXT, store_id, store_name, region, product_id, product_name, category, units_sold::TEXT,
            on_promotion::INT::TEXT, stockout_flag::INT::TEXT, unit_price_inr::TEXT, revenue_inr::TEXT] AS f
    FROM retail_sales
), lines AS (
    SELECT *, array_to_string(list_transform(
        f, lambda v: CASE WHEN regexp_matches(v, '[",\r\n]') THEN '"' || replace(v, '"', '""') || '"'
            ELSE coalesce(v, '') END
    ), ',') AS line
    FROM fields
)
SELECT row_number() OVER (ORDER BY sale_date, store_id, product_id, line) AS position, line FROM lines
