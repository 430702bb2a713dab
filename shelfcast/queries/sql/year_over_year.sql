WITH days AS $series_days
SELECT d.store_id, date_trunc('month', d.sale_date)::DATE AS month_start, count(*) AS pairs,
       count(DISTINCT d.product_id) AS product_count, sum(d.units)::DECIMAL(20, 2) AS units,
       sum(p.units)::DECIMAL(20, 2) AS prior_units,
       CASE WHEN sum(p.units) > 0 THEN sum(d.units) / sum(p.units) END AS growth_ratio
FROM days d JOIN days p ON d.store_id = p.store_id AND d.product_id = p.product_id AND p.sale_date = d.sale_date - 364
GROUP BY 1, 2
