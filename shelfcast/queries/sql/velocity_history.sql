WITH sundays AS (
    SELECT as_of FROM (SELECT unnest(generate_series($first_date, $last_date, INTERVAL 1 DAY))::DATE AS as_of)
    WHERE isodow(as_of) = 7
), ranked AS (
    SELECT as_of, product_id, sum(units_sold)::DECIMAL(20, 2) AS units_last_30d,
           (rank() OVER (PARTITION BY as_of ORDER BY sum(units_sold) DESC))::INT AS demand_rank
    FROM sundays JOIN retail_sales ON sale_date BETWEEN as_of - 30 AND as_of
    WHERE units_sold IS NOT NULL
    GROUP BY 1, 2
)
SELECT r.*, p.demand_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.product_id = r.product_id AND p.as_of = r.as_of - 7
