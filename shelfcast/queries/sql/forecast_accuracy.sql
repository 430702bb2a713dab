-- Sums are in whole hundredths, which divide without moving a tie.
WITH sums AS (
    SELECT store_id, product_id, count(*) AS pairs, (100 * sum(abs(forecast_units - units)))::HUGEINT AS miss,
           (100 * sum(units))::HUGEINT AS actual
    FROM $forecast_pairs
    GROUP BY 1, 2
), scores AS (
    SELECT store_id, product_id, pairs, round_even(miss / pairs, 0) / 100 AS mae,
           round_even(actual / pairs, 0) / 100 AS avg_daily_units,
           round_even(10000000 * miss / greatest(10000 * actual, pairs), 0) / 10 AS mae_pct
    FROM sums
)
SELECT *, row_number() OVER (ORDER BY mae_pct, store_id, product_id) AS position FROM scores
