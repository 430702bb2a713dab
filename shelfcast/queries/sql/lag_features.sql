SELECT * EXCLUDE (dow, month, is_weekend, roll_7_mean, roll_14_mean) REPLACE (units_sold::DECIMAL(20, 2) AS units_sold)
FROM $feature_table
