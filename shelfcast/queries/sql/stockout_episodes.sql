WITH out_days AS (SELECT DISTINCT store_id, product_id, sale_date FROM retail_sales WHERE stockout_flag), edges AS (
    SELECT *, lag(sale_date) OVER w IS DISTINCT FROM sale_date - 1 AS opens,
           lead(sale_date) OVER w IS DISTINCT FROM sale_date + 1 AS closes, sale_date - lag(sale_date) OVER w AS since
    FROM out_days
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
)
SELECT o.store_id, o.product_id, o.sale_date AS start_date, c.sale_date AS end_date,
       (end_date - start_date + 1)::INT AS days,
       o.since::INT AS days_since_previous, end_date = series_end AS is_ongoing
FROM (FROM edges WHERE opens) o
ASOF JOIN (FROM edges WHERE closes) c ON o.store_id = c.store_id AND o.product_id = c.product_id
    AND o.sale_date <= c.sale_date
JOIN (SELECT store_id, product_id, max(sale_date) AS series_end FROM retail_sales GROUP BY ALL) s
    ON s.store_id = o.store_id AND s.product_id = o.product_id
