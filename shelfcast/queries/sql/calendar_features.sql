SELECT *, (isodow(sale_date) - 1)::INT AS dow, month(sale_date)::INT AS month,
       (isodow(sale_date) > 5)::INT AS is_weekend
FROM $model_input
