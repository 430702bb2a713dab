SELECT * EXCLUDE (is_complete), CASE WHEN is_complete THEN if(row_number() OVER (
           PARTITION BY store_id, product_id, is_complete
           ORDER BY sale_date DESC, product_name DESC NULLS LAST, category DESC NULLS LAST
       ) <= 14, 'validation', 'train') END AS split
FROM (SELECT *, units_sold + on_promotion + roll_14_mean IS NOT NULL AS is_complete FROM $feature_table)
QUALIFY count(*) FILTER (is_complete) OVER (PARTITION BY store_id, product_id) >= 60
