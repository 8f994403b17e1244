-- uses: product_cosines
WITH RECURSIVE links AS MATERIALIZED (
    SELECT product_id AS here, other_product_id AS there
    FROM product_cosines
    WHERE shared_customers >= 3 AND round(similarity, 9) >= 0.3
), labels (node, label) USING KEY (node) AS (
    SELECT DISTINCT product_id, product_id FROM owned_products
    UNION ALL
    SELECT there, min(changed.label)
    FROM labels changed
    JOIN links ON here = changed.node
    JOIN recurring.labels held ON there = held.node AND changed.label < held.label
    GROUP BY there
)
SELECT node AS product_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM labels
