-- The history is listed newest first.
WITH RECURSIVE walk AS (
    SELECT store_id, product_id, 0 AS step, max(sale_date) AS day, list(units::DOUBLE ORDER BY sale_date DESC) AS h
    FROM $series_days
    GROUP BY 1, 2
    UNION ALL
    SELECT store_id, product_id, step + 1, day + 1, list_prepend(greatest(0,
        (coalesce(h[7], list_avg(h)) + coalesce(h[14], list_avg(h)) + list_avg(h[1:7]) + list_avg(h[1:14])) / 4), h)
    FROM walk
    WHERE step < 14
)
SELECT store_id, product_id, step, day AS forecast_date, h[1] AS forecast_units FROM walk WHERE step > 0
