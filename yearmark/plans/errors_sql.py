"""DuckDB reference queries for the error analysis of the publisher-mean baseline."""

from yearmark.plans.feature_sets_sql import (
    ABSTRACT_LENGTH,
    AUTHOR_COUNT,
    DENSE_STANDARD_FEATURES,
    EDITOR_COUNT,
)
from yearmark.plans.profiling_sql import (
    SUMMARY_STATS,
    QUARTILES,
    build_year_density_sql,
)

_ERRORS = """(
    WITH scored AS (
        SELECT *, floor(avg(year) OVER (PARTITION BY coalesce(publisher, 'Unknown')) + 0.5) AS predicted
        FROM papers_train WHERE year IS NOT NULL),
    errors AS (SELECT *, year - predicted AS error FROM scored),
    placed AS (
        SELECT *, (SELECT quantile_cont(error, 0.25) FROM errors) AS lower_quartile,
               (SELECT quantile_cont(error, 0.75) FROM errors) AS upper_quartile,
               (SELECT quantile_cont(abs(error), 0.75) FROM errors) AS large
        FROM errors)
    SELECT *, if(abs(error) > large, 'high', 'low') AS cohort,
           CASE WHEN error < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low'
                WHEN error > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high' END AS side
    FROM placed)"""

_FEATURES_WITH_ERRORS = f"{DENSE_STANDARD_FEATURES} JOIN {_ERRORS} USING (paper_id)"

_RANKED_CORRELATION = """corr(value, error) AS correlation,
       row_number() OVER (ORDER BY round(abs(corr(value, error)), 9) DESC, block, item)::INT AS rank"""

RESIDUAL_SUMMARY_SQL = f"""
SELECT count(*) AS n, avg(abs(value)) AS mae, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_error, {QUARTILES}, max(value) AS max_error,
       min(value) FILTER (side IS NULL) AS whisker_low, max(value) FILTER (side IS NULL) AS whisker_high,
       count(side) AS n_outliers
FROM (SELECT error AS value, side FROM {_ERRORS})
"""

RESIDUAL_OUTLIERS_SQL = f"""
SELECT paper_id, year, predicted, error, side, entrytype, publisher, title, {AUTHOR_COUNT} AS author_count
FROM {_ERRORS} WHERE side IS NOT NULL
"""

LARGE_ERRORS_SQL = f"""
SELECT paper_id, year, predicted, error, {AUTHOR_COUNT} AS author_count, {EDITOR_COUNT} AS editor_count,
       {ABSTRACT_LENGTH} AS abstract_length
FROM {_ERRORS} WHERE abs(error) > 10
"""

PAPERS_WITHOUT_OUTLIERS_SQL = f"""
SELECT * FROM papers_train WHERE paper_id NOT IN (SELECT paper_id FROM {_ERRORS} WHERE side IS NOT NULL)
"""

COHORT_PROFILES_SQL = f"""
SELECT cohort, block, item, {SUMMARY_STATS} FROM {_FEATURES_WITH_ERRORS} GROUP BY cohort, block, item
"""

COHORT_DENSITIES_SQL = build_year_density_sql(
    f"SELECT cohort, year FROM {_ERRORS}", "cohort"
)

HIGH_ERROR_CORRELATIONS_SQL = f"""
SELECT block, item, {_RANKED_CORRELATION}
FROM {_FEATURES_WITH_ERRORS} WHERE cohort = 'high'
GROUP BY block, item HAVING min(value) < max(value) AND min(error) < max(error)
"""

TRAINING_ERROR_CORRELATIONS_SQL = f"""
SELECT block, item, {_RANKED_CORRELATION}
FROM {_FEATURES_WITH_ERRORS}
GROUP BY block, item HAVING count(DISTINCT round(value, 9)) > 2 AND min(error) < max(error)
"""
