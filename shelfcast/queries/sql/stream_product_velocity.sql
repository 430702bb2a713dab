SELECT * FROM $product_velocity
