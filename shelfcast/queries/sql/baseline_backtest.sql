WITH days AS (
    SELECT *, isodow(sale_date) AS weekday, $last_date - (14 * (($last_date - sale_date) // 14 + 1))::INT AS origin,
           avg(units) OVER w AS mean, count(*) OVER w AS n
    FROM $series_days
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date ROWS 13 PRECEDING)
), predicted AS (
    SELECT t.store_id, t.product_id, t.units, h.mean AS mean_14, coalesce(s.units::DOUBLE, h.mean) AS same_weekday, h.n
    FROM days t
    ASOF JOIN days h ON t.store_id = h.store_id AND t.product_id = h.product_id AND t.origin >= h.sale_date
    ASOF LEFT JOIN days s
        ON t.store_id = s.store_id AND t.product_id = s.product_id AND t.weekday = s.weekday AND t.origin >= s.sale_date
)
SELECT store_id, product_id, method, count(*) AS scored_days, avg(abs(prediction - units::DOUBLE)) AS mae,
       100 * mae / greatest(avg(units), 0.000001) AS mae_pct
FROM predicted UNPIVOT (prediction FOR method IN (mean_14, same_weekday))
WHERE n = 14
GROUP BY 1, 2, 3
