WITH levelled AS (
    SELECT *, avg(units) OVER (PARTITION BY store_id, product_id) AS level, (isodow(sale_date) - 1)::INT AS weekday,
           month(sale_date)::INT AS month
    FROM $series_days
)
SELECT product_id, cycle, slot, count(*) AS days, sum(units) / sum(level) AS seasonal_index
FROM levelled UNPIVOT (slot FOR cycle IN (weekday, month))
WHERE level > 0
GROUP BY ALL
