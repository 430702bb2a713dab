WITH products AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, product_id, sum(units_sold) AS units
    FROM retail_sales
    WHERE units_sold > 0
    GROUP BY 1, 2
)
SELECT month_start, product_id, units::DOUBLE AS estimated_units, (sum(units) OVER m)::DECIMAL(20, 2) AS month_units
FROM products
WINDOW m AS (PARTITION BY month_start)
QUALIFY 100 * units >= sum(units) OVER m
