"""DuckDB reference queries for the jobs that select and filter papers."""

FIRST_PAPERS_SQL = "SELECT * FROM papers_train ORDER BY paper_id LIMIT 5"

COMPLETE_PAPERS_SQL = """
SELECT paper_id, year, title, publisher, author FROM papers_train
WHERE year IS NOT NULL AND title IS NOT NULL AND publisher IS NOT NULL AND author IS NOT NULL
"""

AUTHOR_PAPERS_SQL = """
WITH listed AS (SELECT unnest(author) AS name, paper_id, year, title FROM papers_train)
SELECT DISTINCT * FROM listed
WHERE name = (SELECT name FROM listed WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
"""

TOP_PUBLISHER_PAPERS_SQL = """
SELECT paper_id, publisher, year FROM papers_train
WHERE publisher IN (SELECT publisher FROM papers_train WHERE publisher IS NOT NULL
                    GROUP BY publisher ORDER BY count(*) DESC, publisher LIMIT 20)
"""

UNREVISED_TEST_PAPERS_SQL = "SELECT * FROM papers_test WHERE paper_id NOT IN (SELECT paper_id FROM paper_arrivals)"
