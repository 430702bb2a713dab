-- One row per series and date with known units.
SELECT store_id, product_id, sale_date, sum(units_sold) AS units,
       coalesce(bool_or(on_promotion), false) AS promoted, coalesce(bool_or(stockout_flag), false) AS stockout
FROM retail_sales
GROUP BY ALL
HAVING count(units_sold) > 0
