SELECT *, review_text IS NOT NULL AS has_text FROM reviews WHERE rating IN (1, 2, 3, 4, 5)
