SELECT * FROM $feature_table WHERE units_sold + on_promotion + roll_14_mean IS NOT NULL
