"""DuckDB reference queries for the feature matrices and per-feature statistics."""

from yearmark.plans.encoding_sql import RECORD_VALUES
from yearmark.plans.feature_sets_sql import (
    AUTHOR_COUNT,
    BOTH,
    DENSE_STANDARD_FEATURES,
    FINAL_FEATURES,
    STANDARD_FEATURES,
    joined,
    number_block,
    term_block,
)

STANDARD_FEATURES_SQL = f"SELECT paper_id, block, item, value FROM {STANDARD_FEATURES}"

FINAL_FEATURES_SQL = f"SELECT * FROM {FINAL_FEATURES}"

FEATURE_CATALOG_SQL = f"""
WITH uses AS (
    SELECT origin, block, item FROM {FINAL_FEATURES}
    UNION ALL SELECT NULL, unnest(['author_count', 'abstract_length', 'editor_count']), ''),
features AS (
    SELECT block, item, count(*) FILTER (origin = 'train') AS n_train, count(*) FILTER (origin = 'test') AS n_test,
           list_position(['entrytype', 'publisher', 'author', 'author_count', 'title', 'abstract',
                          'abstract_length', 'editor', 'editor_count'], block) AS place
    FROM uses GROUP BY block, item)
SELECT block, item, (row_number() OVER (ORDER BY place, item) - 1)::INT AS slot, n_train, n_test,
       block = 'abstract' AND item IN (SELECT item FROM features WHERE block = 'title') AS repeated_name
FROM features
"""

TEST_FEATURES_BY_COLUMN_SQL = f"""
SELECT paper_id, block, item, value
FROM ({term_block(BOTH, "title", "title", None, "n")}
      UNION ALL {term_block(BOTH, "author", joined("author"), None, "n")}
      UNION ALL {term_block(BOTH, "abstract", "abstract", None, "tfidf")}
      UNION ALL {number_block(BOTH, "author_count", AUTHOR_COUNT)})
WHERE origin = 'test'
"""

NON_BINARY_FEATURES_SQL = f"""
SELECT block, item, count(*) FILTER (value <> 0) AS n_nonzero, max(value) AS max_value
FROM {DENSE_STANDARD_FEATURES}
GROUP BY block, item HAVING count(DISTINCT round(value, 9)) > 2
"""

_YEAR_LINE_FITS = f"""(
    SELECT block, item, count(*) AS n, count(*) FILTER (value <> 0) AS n_nonzero, regr_slope(year, value) AS slope,
           regr_intercept(year, value) AS intercept, nullif(pow(corr(year, value), 2), 'NaN') AS r2
    FROM {DENSE_STANDARD_FEATURES} JOIN papers_train USING (paper_id)
    WHERE year IS NOT NULL
    GROUP BY block, item HAVING min(value) < max(value))"""

_F_SCORE = "CASE WHEN round(r2, 12) < 1 THEN r2 * (n - 2) / (1 - r2) END AS f_score"
_F_RANK = "row_number() OVER (ORDER BY round(r2, 12) DESC, block, item)::INT AS rank"

YEAR_TREND_LINES_SQL = (
    f"SELECT block, item, slope, intercept, r2 FROM {_YEAR_LINE_FITS}"
)

TOP_FEATURES_SQL = f"""
SELECT {_F_RANK}, block, item, n_nonzero, {_F_SCORE} FROM {_YEAR_LINE_FITS} WHERE r2 IS NOT NULL QUALIFY rank <= 20
"""

TOP_CATEGORIES_SQL = f"""
WITH dated AS (
    SELECT *, count(*) OVER whole AS n, avg(year) OVER whole AS mean, var_pop(year) OVER whole AS variance
    FROM {RECORD_VALUES} WHERE year IS NOT NULL WINDOW whole AS (PARTITION BY block)),
indicators AS (
    SELECT block, item, n, count(*) AS m, pow(avg(year) - mean, 2) * m / (n - m) / variance AS r2
    FROM dated GROUP BY block, item, n, mean, variance HAVING m < n AND variance > 0)
SELECT {_F_RANK}, block AS column_name, item AS value, m AS n_records, {_F_SCORE} FROM indicators QUALIFY rank <= 3
"""
