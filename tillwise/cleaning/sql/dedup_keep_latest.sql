-- uses: standardized_legacy
SELECT row_id, name, email, signup_date, city, marketing_segment
FROM standardized_legacy
WHERE dropped_as IS NULL
QUALIFY email IS NULL OR row_number() OVER (
    PARTITION BY email ORDER BY signup_date DESC NULLS FIRST, row_id DESC
) = 1
