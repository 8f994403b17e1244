SELECT * REPLACE (coalesce(city, 'Unknown') AS city, coalesce(gender, 'Not specified') AS gender),
       age IS NULL AS age_missing
FROM customers
