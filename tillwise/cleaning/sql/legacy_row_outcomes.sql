-- uses: standardized_legacy
WITH by_email AS (
    SELECT *,
           CASE WHEN email IS NULL THEN row_id ELSE first_value(row_id) OVER (
               PARTITION BY email ORDER BY signup_date DESC NULLS FIRST, row_id DESC
           ) END AS email_winner
    FROM standardized_legacy
    WHERE dropped_as IS NULL
), by_name AS (
    SELECT row_id,
           first_value(row_id) OVER (
               PARTITION BY CASE WHEN name IS NULL OR city IS NULL
                   THEN [name, email, signup_date::VARCHAR, city, marketing_segment]
                   ELSE [lower(name), lower(city)] END
               ORDER BY signup_date DESC NULLS FIRST, row_id DESC
           ) AS name_winner
    FROM by_email
    WHERE email_winner = row_id
)
SELECT row_id,
       CASE WHEN entry.dropped_as IS NOT NULL THEN entry.dropped_as
            WHEN email_winner <> row_id THEN 'email_duplicate'
            WHEN name_winner <> row_id THEN 'name_city_duplicate'
            ELSE 'kept' END AS outcome,
       nullif(coalesce(name_winner, email_winner), row_id) AS replaced_by
FROM standardized_legacy AS entry LEFT JOIN by_email USING (row_id) LEFT JOIN by_name USING (row_id)
