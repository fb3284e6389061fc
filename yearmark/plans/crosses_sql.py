"""DuckDB reference query for feature crosses between blocks."""

from yearmark.plans.matrices_sql import STANDARD_FEATURES_SQL

CROSSED_BLOCKS_SQL = f"""
WITH placed AS (
    SELECT paper_id, block, item, value, dense_rank() OVER (PARTITION BY block ORDER BY item) - 1 AS place,
           count(DISTINCT item) OVER (PARTITION BY block) AS size
    FROM ({STANDARD_FEATURES_SQL}))
SELECT paper_id, l.block AS left_block, l.item AS left_item, r.block AS right_block, r.item AS right_item,
       l.place * r.size + r.place AS slot, l.value * r.value AS value
FROM placed l JOIN placed r USING (paper_id)
WHERE (l.block, r.block) IN (('publisher', 'title'), ('title', 'abstract'))
"""
