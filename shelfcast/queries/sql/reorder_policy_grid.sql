WITH leads AS (
    SELECT issue_date, store_id, product_id, step::INT AS lead_days, forecast_date AS deadline,
           min(forecast_date) OVER plan AS first_date,
           coalesce(sum(forecast_units) OVER (plan ORDER BY step), 0) AS lead_units,
           sum(forecast_units) OVER plan AS total, count(forecast_units) OVER plan AS known
    FROM $plan_rows
    WINDOW plan AS (PARTITION BY issue_date, store_id, product_id)
    QUALIFY step IN (3, 5, 7, 10) AND forecast_date <= $last_date
), outcomes AS (
    SELECT l.*, coalesce(sum(units_sold), 0) AS actual
    FROM leads l
    LEFT JOIN retail_sales s ON l.store_id = s.store_id AND l.product_id = s.product_id
        AND sale_date BETWEEN first_date AND deadline
    GROUP BY ALL
), orders AS (
    SELECT *,
           round_even((10 * (lead_units * known + safety_days * total))::BIGINT / (10 * known), 0)::BIGINT AS quantity
    FROM (SELECT *, unnest([0, 1, 2, 3, 5]) AS safety_days FROM outcomes)
)
SELECT lead_days, safety_days, count(*) AS plans, count(*) FILTER (quantity >= actual) AS covered_plans,
       sum(quantity)::BIGINT AS total_quantity, sum(greatest(actual - quantity, 0))::DECIMAL(20, 2) AS shortfall_units
FROM orders
GROUP BY 1, 2
