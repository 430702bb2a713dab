WITH days AS (FROM $series_days WHERE NOT stockout), promotions AS (
    SELECT p.store_id, p.product_id, p.sale_date, p.units, avg(o.units) AS baseline
    FROM days p JOIN days o USING (store_id, product_id)
    WHERE p.promoted AND NOT o.promoted AND abs(p.sale_date - o.sale_date) IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT product_id, count(*) AS promoted_days, sum(units)::DECIMAL(20, 2) AS promoted_units,
       sum(baseline) AS baseline_units,
       CASE WHEN baseline_units > 1e-12 THEN promoted_units / baseline_units END AS lift
FROM promotions
GROUP BY 1
