WITH watched AS (
    SELECT store_id, product_id, sale_date > $last_date - 14 AS is_recent, feature, round(value, 6) AS value
    FROM (SELECT * REPLACE (on_promotion::DOUBLE AS on_promotion) FROM $complete_feature_rows)
    UNPIVOT (value FOR feature IN (units_sold, on_promotion, lag_7, lag_14, roll_7_mean, roll_14_mean))
), compared AS (
    SELECT *,
           count(*) FILTER (is_recent) OVER below / count(*) FILTER (is_recent) OVER series
             - count(*) FILTER (NOT is_recent) OVER below / count(*) FILTER (NOT is_recent) OVER series AS gap,
           value < min(value) FILTER (NOT is_recent) OVER series
             OR value > max(value) FILTER (NOT is_recent) OVER series AS is_outside
    FROM watched
    WINDOW series AS (PARTITION BY store_id, product_id, feature), below AS (series ORDER BY value)
)
SELECT store_id, product_id, feature, count(*) FILTER (NOT is_recent) AS training_rows,
       count(*) FILTER (is_recent) AS recent_rows, max(abs(gap)) AS distance,
       count(*) FILTER (is_outside) AS outside_rows
FROM compared
GROUP BY ALL
HAVING training_rows >= 60 AND recent_rows > 0
