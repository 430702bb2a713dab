-- Each plan's order with five lead days and three safety days. Whole tenths divide without moving a tie.
SELECT *, round_even((10 * (lead_units * known + 3 * total))::BIGINT / (10 * known), 0)::BIGINT AS quantity
FROM (
    SELECT issue_date, store_id, product_id, count(*) AS plan_rows, count(forecast_units) AS known,
           sum(forecast_units) AS total, coalesce(sum(forecast_units) FILTER (step <= 5), 0) AS lead_units,
           min(forecast_date) AS first_date, max(forecast_date) FILTER (step = 5) AS deadline
    FROM $plan_rows
    GROUP BY ALL
)
