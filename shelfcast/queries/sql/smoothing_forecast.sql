WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, lead(sale_date) OVER w IS NULL AS is_last
    FROM $series_days
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
), states AS (
    SELECT store_id, product_id, max(n) AS n, avg(units) AS level, [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS offsets
    FROM days
    WHERE n <= 14
    GROUP BY 1, 2
    HAVING count(*) = 14
    UNION ALL
    SELECT store_id, product_id, n, level + 0.2 * miss,
           list_transform(offsets, lambda o, i: if(i = weekday, o + 0.1 * miss, o))
    FROM (SELECT s.store_id, s.product_id, d.n, level, offsets, isodow(sale_date) AS weekday,
                 units::DOUBLE - level - offsets[isodow(sale_date)] AS miss
          FROM states s JOIN days d ON s.store_id = d.store_id AND s.product_id = d.product_id AND d.n = s.n + 1)
)
SELECT store_id, product_id, forecast_date, level, greatest(0, level + offsets[isodow(forecast_date)]) AS forecast_units
FROM (SELECT *, sale_date + unnest(range(1, 15))::INT AS forecast_date
      FROM states JOIN days USING (store_id, product_id, n) WHERE is_last)
