WITH days AS $series_days, usual AS (
    SELECT store_id, product_id, sale_date,
           avg(units) OVER (PARTITION BY store_id, product_id ORDER BY sale_date ROWS 13 PRECEDING) AS expected_units
    FROM days
    WHERE NOT stockout
), prices AS (
    SELECT store_id, product_id, sale_date, max(unit_price_inr) AS unit_price_inr
    FROM retail_sales
    WHERE unit_price_inr IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT sale_date, store_id, product_id, units::DECIMAL(20, 2) AS units, expected_units,
       CASE WHEN expected_units < units THEN 0 ELSE expected_units - units END AS lost_units, unit_price_inr,
       lost_units * unit_price_inr AS lost_revenue
FROM (FROM days WHERE stockout)
ASOF LEFT JOIN usual USING (store_id, product_id, sale_date)
ASOF LEFT JOIN prices USING (store_id, product_id, sale_date)
