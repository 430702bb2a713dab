SELECT *, avg(total_units) OVER w AS trailing_14d_avg,
       CASE WHEN total_units * count(total_units) OVER w > 2 * sum(total_units) OVER w THEN 'spike'
            WHEN 5 * total_units * count(total_units) OVER w < 2 * sum(total_units) OVER w THEN 'drop' END AS kind
FROM $daily_demand
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date, product_name NULLS FIRST, category NULLS FIRST
             ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
