SELECT * EXCLUDE (dow, month, is_weekend, lag_7, lag_14) REPLACE (units_sold::DECIMAL(20, 2) AS units_sold)
FROM $feature_table
