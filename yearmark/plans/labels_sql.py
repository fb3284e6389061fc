"""DuckDB reference queries for year label transformations and outlier trimming."""

YEAR_FORMS_SQL = """
SELECT paper_id, year,
       CASE WHEN year < 1980 THEN 1980 WHEN year > 2023 THEN 2023 ELSE year END AS clipped,
       log_year,
       ln(year::DOUBLE - min(year) OVER () + 1) AS shifted_log,
       (year::DOUBLE - 2012) / (2023 - 1952) AS scaled,
       log_year / nullif(max(log_year) OVER (), 0) AS weight
FROM (SELECT *, CASE WHEN year >= 0 THEN ln(1 + year::DOUBLE) END AS log_year FROM papers_train)
"""

TRIMMED_PAPERS_SQL = """
SELECT paper_id, year, (SELECT quantile_cont(year, 0.05) FROM papers_train) AS cutoff
FROM papers_train
WHERE year >= (SELECT quantile_cont(year, 0.05) FROM papers_train)
"""
