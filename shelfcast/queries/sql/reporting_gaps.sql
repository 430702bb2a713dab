WITH reports AS (
    SELECT store_id, sale_date, count(DISTINCT product_id) AS products FROM retail_sales GROUP BY ALL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), $last_date, INTERVAL 1 DAY))::DATE AS day
    FROM reports
    GROUP BY 1
)
SELECT c.store_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
       max(day) = $last_date AS is_open, products AS products_before
FROM calendar c ASOF JOIN reports r ON c.store_id = r.store_id AND c.day >= r.sale_date
WHERE day > sale_date
GROUP BY c.store_id, sale_date, products
