WITH records AS $sales_csv_scan, fields AS (
    FROM (FROM records WHERE is_well_formed) UNPIVOT INCLUDE NULLS (
        field FOR column_name IN (sale_date, store_id, store_name, region, product_id, product_name, category,
                                  units_sold, on_promotion, stockout_flag, unit_price_inr, revenue_inr))
), judged AS (
    SELECT file_id, line_no, column_name, CASE
        WHEN field IS NULL THEN CASE WHEN column_name IN ('sale_date', 'store_id', 'product_id') THEN 'missing' END
        WHEN column_name = 'sale_date' THEN
            CASE WHEN strftime(try_cast(field AS DATE), '%Y-%m-%d') IS DISTINCT FROM field
                   OR length(field) <> 10 OR field < '0001' THEN 'malformed' END
        WHEN column_name IN ('store_id', 'product_id') THEN CASE WHEN length(field) > 10 THEN 'too_long' END
        WHEN column_name IN ('store_name', 'product_name') THEN CASE WHEN length(field) > 100 THEN 'too_long' END
        WHEN column_name IN ('region', 'category') THEN CASE WHEN length(field) > 50 THEN 'too_long' END
        WHEN column_name IN ('on_promotion', 'stockout_flag') THEN
            CASE WHEN field NOT IN ('0', '1') THEN 'malformed' END
        WHEN NOT regexp_full_match(field, '-?[0-9]+(\.[0-9][0-9]?)?') THEN 'malformed'
        WHEN length(ltrim(split_part(field, '.', 1), '-0')) > if(column_name = 'revenue_inr', 12, 8) THEN 'out_of_range'
    END AS rule
    FROM fields
)
SELECT * FROM judged WHERE rule IS NOT NULL
UNION ALL
SELECT file_id, line_no, 'record', 'shape' FROM records WHERE NOT is_well_formed
