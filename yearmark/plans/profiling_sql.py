"""DuckDB reference queries for the profiling jobs."""

from yearmark.plans.feature_sets_sql import (
    ABSTRACT_LENGTH,
    AUTHOR_COUNT,
    BOTH,
    EDITOR_COUNT,
    FILLED_EDITORS,
    mentions_year,
)
from yearmark.sources.tables import TABLES

QUARTILES = """quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.5) AS median,
       quantile_cont(value::DOUBLE, 0.75) AS q3"""

SUMMARY_STATS = f"""count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value)::DOUBLE AS min_value, {QUARTILES}, max(value)::DOUBLE AS max_value"""

# One row per author and paper for the 100 most frequent authors.
TOP_AUTHOR_PAPERS = """(
    WITH listed AS (FROM (SELECT paper_id, year, unnest(author) AS name FROM papers_train) WHERE name IS NOT NULL),
    leaders AS (
        SELECT name, row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, count(*) AS listings
        FROM listed GROUP BY name QUALIFY rank <= 100)
    SELECT DISTINCT * FROM leaders JOIN listed USING (name))"""


def box_stats(source_query: str, group_column: str) -> str:
    """Build SQL for box plot statistics of `value` in `source_query`, grouped by `group_column`."""
    within_fences = "value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""
    WITH observed AS ({source_query}), quartiles AS (SELECT {group_column}, {QUARTILES} FROM observed GROUP BY {group_column})
    SELECT {group_column}, count(*) AS n, q1, median, q3, min(value) FILTER ({within_fences}) AS whisker_low,
           max(value) FILTER ({within_fences}) AS whisker_high, count(*) FILTER (NOT {within_fences}) AS n_outliers
    FROM observed JOIN quartiles USING ({group_column})
    GROUP BY {group_column}, q1, median, q3"""


def build_year_density_sql(source_query: str, group_column: str) -> str:
    """Build SQL for a Gaussian kernel density estimate of `year` in `source_query`, grouped by `group_column`."""
    return f"""
    WITH observed AS ({source_query}),
    shapes AS (
        SELECT {group_column}, min(year) AS low, max(year) AS high, stddev_samp(year) * pow(count(*), -0.2) AS h
        FROM observed GROUP BY {group_column} HAVING min(year) < max(year)),
    grid AS (
        SELECT *, low - 3 * h + (high - low + 6 * h) * point / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM shapes))
    SELECT {group_column}, point, x, avg(exp(-pow((x - year) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN observed USING ({group_column})
    GROUP BY {group_column}, point, x"""


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{origin}' AS origin, '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_filled,
       n_rows - n_filled AS n_null, n_null / nullif(n_rows, 0) AS null_share, count(DISTINCT {column}) AS n_distinct
FROM papers_{origin}"""
    for origin in ("train", "test")
    for column in TABLES[f"papers_{origin}"]
)

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{measure}' AS measure, {SUMMARY_STATS} FROM (SELECT {expr} AS value FROM papers_train)"
    for measure, expr in [
        ("year", "year"),
        ("author_count", AUTHOR_COUNT),
        ("editor_count", EDITOR_COUNT),
        ("abstract_length", ABSTRACT_LENGTH),
    ]
)

CATEGORY_COUNTS_SQL = """
SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank
FROM (SELECT unnest(['entrytype', 'publisher', 'year']) AS column_name,
             unnest([entrytype, publisher, year::VARCHAR]) AS value FROM papers_train)
WHERE value IS NOT NULL
GROUP BY column_name, value
"""

DISTINCT_CATEGORIES_SQL = """
SELECT 'entrytype' AS column_name, entrytype AS value FROM papers_train
UNION SELECT 'publisher', publisher FROM papers_train
"""

YEAR_QUANTILES_SQL = """
SELECT quantile_cont(year, 0.05) AS p5, quantile_cont(year, 0.25) AS p25, quantile_cont(year, 0.5) AS p50,
       quantile_cont(year, 0.75) AS p75, quantile_cont(year, 0.95) AS p95
FROM papers_train
"""

YEAR_HISTOGRAM_SQL = """
WITH span AS (
    SELECT min(year) - if(min(year) = max(year), 0.5, 0) AS lo, max(year) + if(min(year) = max(year), 0.5, 0) AS hi,
           count(year) AS total
    FROM papers_train HAVING count(year) > 0),
bins AS (SELECT *, (hi - lo)::DOUBLE / 30 AS width, unnest(range(30))::INT AS bin FROM span)
SELECT bin, lo + bin * width AS bin_start, lo + (bin + 1) * width AS bin_end, count(year) AS n,
       count(year) / (width * total) AS density
FROM bins LEFT JOIN papers_train
     ON 30 * (year - lo) >= bin * (hi - lo) AND (30 * (year - lo) < (bin + 1) * (hi - lo) OR bin = 29)
GROUP BY bin, lo, width, total
"""

YEAR_DENSITY_SQL = f"""
SELECT point, x, density
FROM ({build_year_density_sql("SELECT 0 AS everything, year FROM papers_train WHERE year IS NOT NULL", "everything")})
"""

PUBLISHER_MEAN_YEAR_SQL = """
SELECT publisher, count(*) AS n, sum(year)::DOUBLE / count(*) AS mean_year,
       row_number() OVER (ORDER BY mean_year, publisher)::INT AS rank
FROM papers_train WHERE publisher IS NOT NULL AND year IS NOT NULL
GROUP BY publisher
"""

TOP_PUBLISHER_YEAR_BOXES_SQL = box_stats(
    """SELECT publisher, year AS value FROM papers_train
       WHERE year IS NOT NULL AND publisher IN (
           SELECT publisher FROM papers_train WHERE publisher IS NOT NULL AND year IS NOT NULL
           GROUP BY publisher ORDER BY count(*) DESC, publisher LIMIT 30)""",
    "publisher",
)

AUTHOR_COUNT_BOXES_SQL = box_stats(
    f"SELECT year, {AUTHOR_COUNT} AS value FROM papers_train", "year"
)

YEAR_MENTION_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count(*) AS n, count(*) FILTER (flag = 1) AS n_mentions,
       nullif(corr(flag, year), 'NaN') AS correlation
FROM (SELECT year, {mentions_year(column)} AS flag FROM papers_train WHERE year IS NOT NULL)"""
    for column in ("title", "abstract")
)

NAME_FREQUENCIES_SQL = f"""
SELECT role, name, count(*) AS n, count(DISTINCT (origin, paper_id)) AS n_records,
       count(*) >= if(role = 'author', 25, 5) AS frequent
FROM (SELECT 'author' AS role, origin, paper_id, unnest(author) AS name FROM {BOTH}
      UNION ALL SELECT 'editor', origin, paper_id, unnest({FILLED_EDITORS}) FROM {BOTH})
WHERE name IS NOT NULL
GROUP BY role, name
"""

TOP_AUTHOR_YEAR_STATS_SQL = f"""
SELECT name, rank, listings, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_year, {QUARTILES}, max(value) AS max_year
FROM (SELECT *, year AS value FROM {TOP_AUTHOR_PAPERS})
GROUP BY name, rank, listings
"""
