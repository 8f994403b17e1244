-- uses: standardized_legacy
SELECT row_id, name, email, signup_date, city, marketing_segment
FROM standardized_legacy
WHERE dropped_as IS NULL
QUALIFY row_number() OVER (
    PARTITION BY CASE WHEN name IS NULL OR city IS NULL
        THEN [name, email, signup_date::VARCHAR, city, marketing_segment]
        ELSE [lower(name), lower(city)] END
    ORDER BY signup_date DESC NULLS FIRST, row_id DESC
) = 1
