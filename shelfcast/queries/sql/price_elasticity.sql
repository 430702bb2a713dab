WITH centred AS (
    SELECT product_id, store_id, ln(unit_price_inr) - avg(ln(unit_price_inr)) OVER g AS x,
           ln(units_sold) - avg(ln(units_sold)) OVER g AS y, unit_price_inr > min(unit_price_inr) OVER g AS price_moved
    FROM retail_sales
    WHERE units_sold > 0 AND unit_price_inr > 0 AND on_promotion IS NOT NULL AND stockout_flag IS NOT TRUE
    WINDOW g AS (PARTITION BY product_id, store_id, on_promotion)
)
SELECT product_id, count(*) AS observations, count(DISTINCT store_id) AS store_count,
       CASE WHEN bool_or(price_moved) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY 1
