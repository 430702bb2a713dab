WITH daily AS (
    SELECT product_id, sale_date, product_name, category
    FROM retail_sales
    WHERE product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY count(*) DESC, product_name, category) = 1
), runs AS (
    SELECT product_id, product_name, category, min(sale_date) AS valid_from
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_date)
                  - row_number() OVER (PARTITION BY product_id, product_name, category ORDER BY sale_date) AS run
                      FROM daily)
    GROUP BY product_id, product_name, category, run
)
SELECT product_id, (row_number() OVER w)::INT AS version, product_name, category, valid_from,
       lead(valid_from) OVER w - 1 AS valid_to
FROM runs
WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
