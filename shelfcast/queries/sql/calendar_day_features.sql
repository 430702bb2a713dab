WITH calendar AS (
    SELECT store_id, product_id, unnest(generate_series(min(sale_date), $last_date, INTERVAL 1 DAY))::DATE AS sale_date
    FROM retail_sales
    GROUP BY 1, 2
), filled AS (
    SELECT sale_date, store_id, product_id, coalesce(units, 0) AS u
    FROM calendar LEFT JOIN $series_days USING (sale_date, store_id, product_id)
)
SELECT sale_date, store_id, product_id, u::DOUBLE AS units,
       (lag(u, 7) OVER w)::DOUBLE AS lag_7, (lag(u, 14) OVER w)::DOUBLE AS lag_14,
       CASE WHEN lag_7 IS NOT NULL THEN avg(u) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_7_mean,
       CASE WHEN lag_14 IS NOT NULL THEN avg(u) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_14_mean
FROM filled
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
