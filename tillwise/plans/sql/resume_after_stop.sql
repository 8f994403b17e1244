-- uses: full_refresh
SELECT stage, if(stage = 'cleaning', 'kept', 'ran') AS action, count(*) AS table_count,
       sum(row_count)::BIGINT AS row_count
FROM full_refresh
GROUP BY stage
