WITH sold AS (
    SELECT 'store' AS entity, store_id AS id, store_name AS a, region AS b, sale_date FROM retail_sales
    UNION ALL SELECT 'product', product_id, product_name, category, sale_date FROM retail_sales
), listed AS (
    SELECT 'store' AS entity, store_id AS id, store_name AS a, region AS b, true AS is_listed FROM store_master
    UNION ALL SELECT 'product', product_id, product_name, category, true FROM product_master
)
SELECT entity, id,
       CASE WHEN is_listed IS NULL THEN 'not_listed' WHEN sale_date IS NULL THEN 'never_sold'
           ELSE 'label_differs' END AS problem,
       count(sale_date) AS sales_rows, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM sold FULL JOIN listed USING (entity, id)
WHERE is_listed IS NULL OR sale_date IS NULL OR sold.a IS DISTINCT FROM listed.a OR sold.b IS DISTINCT FROM listed.b
GROUP BY 1, 2, 3
