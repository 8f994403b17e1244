-- uses: clean_reviews
SELECT * REPLACE (nullif(review_text, '') AS review_text) FROM clean_reviews
