WITH seasons AS (
    SELECT year, unnest(['autumn', 'year_end']) AS season,
           unnest([make_date(year, 10, 15), make_date(year, 12, 25)]) AS opens,
           unnest([make_date(year, 11, 15), make_date(year, 12, 31)]) AS closes
    FROM (SELECT DISTINCT year(sale_date)::INT AS year FROM retail_sales)
), series AS (
    SELECT year, season, store_id, product_id, avg(units) FILTER (sale_date >= opens) AS in_season,
           avg(units) FILTER (sale_date < opens) AS in_base
    FROM seasons JOIN $series_days ON sale_date BETWEEN opens - 28 AND closes
    GROUP BY 1, 2, 3, 4
)
SELECT year, season, category, count(*) AS series_count, sum(in_season) AS season_daily_units,
       sum(in_base) AS base_daily_units,
       CASE WHEN base_daily_units > 1e-12 THEN season_daily_units / base_daily_units END AS lift
FROM series LEFT JOIN product_master USING (product_id)
WHERE in_season + in_base IS NOT NULL
GROUP BY 1, 2, 3
