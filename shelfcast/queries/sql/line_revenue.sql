-- The product is a whole number of ten-thousandths; a tie after an even hundredth is rounded down.
SELECT * EXCLUDE (exact) REPLACE (
    (sign(exact) * ((abs(exact) + if(abs(exact) % 200 = 50, 0, 50)) // 100) * 0.01)::DECIMAL(20, 2) AS revenue_inr)
FROM (SELECT *, (units_sold * 100)::HUGEINT * (unit_price_inr * 100)::HUGEINT AS exact FROM retail_sales)
