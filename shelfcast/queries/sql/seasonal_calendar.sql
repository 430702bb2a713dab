SELECT sale_date, store_id, product_id, units::DECIMAL(20, 2) AS units, trend,
       1 + 0.25 * sin(2 * pi() * (dayofyear(sale_date) - 260) / 365) AS yearly,
       if(isodow(sale_date) > 5, 1.25, 1)::DOUBLE AS weekend,
       CASE WHEN day BETWEEN '10-15' AND '11-15' THEN 1.6 WHEN day >= '12-25' THEN 1.4 ELSE 1 END::DOUBLE AS festive,
       trend * yearly * weekend * festive AS factor, units / factor AS adjusted_units
FROM (SELECT *, strftime(sale_date, '%m-%d') AS day, (1 + 0.00015 * (sale_date - $first_date))::DOUBLE AS trend
    FROM $series_days)
