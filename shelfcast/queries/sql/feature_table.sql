SELECT sale_date, store_id, product_id, product_name, category, units_sold::DOUBLE AS units_sold,
       dow, month, is_weekend, on_promotion,
       (lag(units_sold, 7) OVER w)::DOUBLE AS lag_7, (lag(units_sold, 14) OVER w)::DOUBLE AS lag_14,
       CASE WHEN count(units_sold) OVER w7 = 7 THEN avg(units_sold) OVER w7 END AS roll_7_mean,
       CASE WHEN count(units_sold) OVER w14 = 14 THEN avg(units_sold) OVER w14 END AS roll_14_mean
FROM $calendar_features
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date, product_name NULLS FIRST, category NULLS FIRST),
       w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
