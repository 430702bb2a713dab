WITH framed AS (
    SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q,
           avg(units) OVER w AS trailing_mean, stddev_samp(x) OVER w / 100 AS deviation
    FROM (SELECT *, (100 * units)::HUGEINT AS x FROM $series_days)
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT sale_date, store_id, product_id, units::DECIMAL(20, 2) AS units, trailing_mean,
       if(n * q = s * s, 0, deviation) AS trailing_sd, (units - trailing_mean) / nullif(trailing_sd, 0) AS z_score
FROM framed
WHERE n = 14 AND (n - 1) * (n * x - s) * (n * x - s) > 9 * n * (n * q - s * s)
