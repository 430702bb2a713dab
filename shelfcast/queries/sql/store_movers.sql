WITH series AS (
    SELECT store_id, product_id,
           coalesce(sum(units_sold) FILTER (sale_date >= $last_date - 30), 0)::DECIMAL(20, 2) AS units_last_30d,
           max(sale_date) FILTER (units_sold > 0) AS last_sold
    FROM retail_sales
    GROUP BY 1, 2
), sides AS (
    SELECT *, 'fast' AS side, row_number() OVER (PARTITION BY store_id ORDER BY units_last_30d DESC, product_id) AS place
    FROM series
    UNION ALL
    SELECT *, 'slow', row_number() OVER (PARTITION BY store_id ORDER BY units_last_30d, product_id) FROM series
)
SELECT store_id, side, place::INT AS position, product_id, units_last_30d, last_sold FROM sides WHERE place <= 3
