-- uses: clean_order_items
-- A replay delivers the lines in the order of their ids, so the lowest id comes first here too.
SELECT * FROM clean_order_items
