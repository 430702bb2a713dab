-- Smoothing written out as weights: a value counts 0.1, times 0.9 for every later one.
WITH demands AS (
    SELECT *, sale_date - lag(sale_date) OVER w AS gap, row_number() OVER w AS i,
           count(*) OVER (PARTITION BY store_id, product_id) AS n
    FROM $series_days
    WHERE units > 0
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
)
SELECT store_id, product_id, count(*) AS demand_days,
       sum(units * pow(0.9, n - i) * if(i = 1, 1, 0.1)) AS demand_size,
       sum(gap * pow(0.9, n - i) * if(i = 2, 1, 0.1)) AS demand_spacing, demand_size / demand_spacing AS daily_rate
FROM demands
GROUP BY 1, 2
HAVING 100 * sum(gap) > 132 * count(gap)
