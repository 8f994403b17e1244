WITH split AS (
    SELECT line_id, file_date,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
           len(fields) = 6 AND array_to_string(fields, ',') = line_text AS well_shaped
    FROM catalog_drops
    WHERE line_no <> 1 AND regexp_matches(line_text, '[^ ]')
), unquoted AS (
    SELECT *,
           [CASE WHEN cell NOT IN ('', 'n/a', 'N/A', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan')
                 THEN cell END
            FOR cell IN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN fields]] AS cells,
           [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN trim(cell) END
            FOR cell IN cells] AS numbers,
           [CASE WHEN regexp_full_match(number, '[+-]?\d+(\.0*)?')
                 THEN try_cast(split_part(number, '.', 1) AS BIGINT) END
            FOR number IN numbers] AS wholes
    FROM split
), typed AS (
    SELECT *, wholes[1] AS product_id, cells[2] AS catalog_name, cells[3] AS category,
           try_cast(numbers[4] AS DOUBLE) AS catalog_price,
           try_cast(numbers[5] AS DECIMAL(12, 2)) AS catalog_cost, wholes[6] AS stock_units,
           CASE WHEN NOT well_shaped THEN 'bad_shape'
                WHEN (cells[1] IS NOT NULL AND product_id IS NULL)
                  OR (cells[4] IS NOT NULL AND isfinite(catalog_price) IS NOT TRUE)
                  OR (cells[5] IS NOT NULL AND catalog_cost IS NULL)
                  OR (cells[6] IS NOT NULL AND stock_units IS NULL) THEN 'bad_number'
                WHEN product_id IS NULL THEN 'no_sku'
                ELSE 'ok' END AS status
    FROM unquoted
)
SELECT line_id, file_date, status,
       CASE WHEN status = 'ok' THEN COLUMNS('product_id|catalog_.*|category|stock_units') END
FROM typed
