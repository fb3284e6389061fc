"""DuckDB reference queries for the reporting jobs."""

from yearmark.plans.profiling_sql import TOP_AUTHOR_PAPERS
from yearmark.sources.tables import TABLES


def _build_null_counts_sql(table: str) -> str:
    return "\nUNION ALL BY NAME ".join(
        f"SELECT 'missing' AS section, '{column}' AS item, count(*) - count({column}) AS n FROM {table}"
        for column in TABLES[table][1:]
    )


PUBLICATION_REPORT_SQL = f"""
{_build_null_counts_sql("papers_train")}
UNION ALL BY NAME
SELECT 'year' AS section, year::VARCHAR AS item, count(*) AS n FROM papers_train WHERE year IS NOT NULL GROUP BY year
UNION ALL BY NAME
(SELECT 'publisher' AS section, publisher AS item, count(*) AS n, avg(year) AS mean_year
 FROM papers_train WHERE publisher IS NOT NULL GROUP BY publisher ORDER BY n DESC, item LIMIT 20)
UNION ALL BY NAME
SELECT 'author' AS section, name AS item, listings AS n, avg(year) AS mean_year
FROM {TOP_AUTHOR_PAPERS} GROUP BY name, listings
UNION ALL BY NAME
SELECT 'author_bucket' AS section, item, count(name) AS n
FROM (VALUES ('1-5', 1, 5), ('6-20', 6, 20), ('21-50', 21, 50), ('51-100', 51, 100), ('101+', 101, NULL))
     AS buckets(item, low, high)
LEFT JOIN (SELECT name, count(*) AS listings FROM (SELECT unnest(author) AS name FROM papers_train) GROUP BY name)
     ON listings BETWEEN low AND coalesce(high, listings)
GROUP BY item
"""

TEST_RECORD_PROFILE_SQL = f"""
WITH counts AS (
    SELECT section, item, count(*) AS n,
           row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item)::INT AS rank
    FROM (SELECT 'entrytype' AS section, entrytype AS item FROM papers_test
          UNION ALL SELECT 'publisher', publisher FROM papers_test
          UNION ALL SELECT 'author', unnest(author) FROM papers_test)
    WHERE item IS NOT NULL GROUP BY section, item)
SELECT 'size' AS section, 'records' AS item, count(*) AS n FROM papers_test
UNION ALL BY NAME {_build_null_counts_sql("papers_test")}
UNION ALL BY NAME
SELECT 'distinct' AS section, 'publisher' AS item, count(*) AS n FROM counts c WHERE c.section = 'publisher'
UNION ALL BY NAME
SELECT 'distinct' AS section, 'author' AS item, count(*) AS n FROM counts c WHERE c.section = 'author'
UNION ALL BY NAME
FROM counts WHERE rank <= CASE section WHEN 'publisher' THEN 20 WHEN 'author' THEN 100 ELSE rank END
"""
