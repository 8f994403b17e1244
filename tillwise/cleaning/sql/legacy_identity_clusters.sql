-- uses: standardized_legacy
WITH RECURSIVE entries AS (
    SELECT row_id, nullif(lower(COLUMNS(['email', 'name', 'city'])), '')
    FROM standardized_legacy
    WHERE dropped_as IS NULL
), clues AS MATERIALIZED (
    SELECT row_id, [email] AS clue FROM entries WHERE email IS NOT NULL
    UNION ALL
    SELECT row_id, [name, city] FROM entries WHERE name IS NOT NULL AND city IS NOT NULL
), labels (row_id, label) USING KEY (row_id) AS (
    SELECT row_id, row_id FROM entries
    UNION ALL
    SELECT row_id, min(lowest)
    FROM (SELECT clue, min(label) AS lowest FROM labels JOIN clues USING (row_id) GROUP BY clue)
    JOIN clues USING (clue)
    JOIN recurring.labels held USING (row_id)
    WHERE lowest < held.label
    GROUP BY row_id
)
SELECT row_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM labels
