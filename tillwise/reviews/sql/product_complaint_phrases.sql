-- uses: clean_reviews
WITH written AS (
    -- A token is a word, or any other sign but white space.
    SELECT review_id, product_id, rating <= 2 AS is_bad,
           regexp_extract_all(review_text, '\pL+(?:[''-]\pL+)*|[^\t-\r\x85\pZ]') AS tokens
    FROM clean_reviews
    WHERE product_id IS NOT NULL AND review_text IS NOT NULL
), runs AS (
    SELECT review_id, product_id, is_bad, tokens[first:first + words - 1] AS run
    FROM (SELECT *, unnest(range(1, len(tokens) - words + 2)) AS first
          FROM (SELECT *, unnest([2, 3]) AS words FROM written))
), counts AS (
    SELECT product_id, lower(array_to_string(run, ' ')) AS phrase,
           count(DISTINCT review_id) FILTER (is_bad) AS bad_reviews,
           count(DISTINCT review_id) FILTER (NOT is_bad) AS other_reviews
    FROM runs
    WHERE list_bool_and(list_transform(run, lambda token: regexp_matches(token, '\pL')))
    GROUP BY ALL
), gaps AS (
    SELECT counts.*, bad_reviews / all_bad - coalesce(other_reviews / nullif(all_other, 0), 0) AS gap
    FROM counts JOIN (
        SELECT product_id, count(*) FILTER (is_bad) AS all_bad,
               count(*) FILTER (NOT is_bad) AS all_other
        FROM written
        GROUP BY product_id
    ) USING (product_id)
    WHERE bad_reviews >= 3
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY round(gap, 9) DESC, phrase)::INTEGER
           AS phrase_rank,
       phrase, bad_reviews, other_reviews, gap
FROM gaps own
WHERE gap > 0 AND NOT EXISTS (
    FROM gaps longer
    WHERE longer.product_id = own.product_id
      AND longer.bad_reviews = own.bad_reviews AND longer.other_reviews = own.other_reviews
      AND (starts_with(longer.phrase, own.phrase || ' ')
           OR ends_with(longer.phrase, ' ' || own.phrase)))
QUALIFY phrase_rank <= 5
