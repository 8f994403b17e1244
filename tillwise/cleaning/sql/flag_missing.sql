SELECT *, city IS NULL AS city_missing, age IS NULL AS age_missing, gender IS NULL AS gender_missing
FROM customers
