"""DuckDB reference queries for the ingestion jobs."""

from yearmark.plans.feature_sets_sql import BOTH, FILLED_ABSTRACT, FILLED_EDITORS

_FILES = r"""(
    SELECT file_id, file_name, records,
           CASE WHEN records IS NOT NULL THEN 'ok'
                WHEN regexp_matches(body, '[^ \t\r\n]') THEN 'invalid' ELSE 'empty' END AS status
    FROM (SELECT *, CASE WHEN len(list_filter(elements, lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) = 0
                         THEN elements END AS records
          FROM (SELECT *, CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS elements
                FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS parsed FROM record_files))))"""

_RECORDS = f"""(
    SELECT file_id, file_name, record_no::INT AS record_no,
           record ->> 'ENTRYTYPE' AS entrytype,
           record ->> 'title' AS title,
           CASE WHEN json_type(record, '$.editor') = 'ARRAY' THEN record ->> '$.editor[*]' END AS editor,
           record ->> 'year' AS year,
           record ->> 'publisher' AS publisher,
           CASE WHEN json_type(record, '$.author') = 'ARRAY' THEN record ->> '$.author[*]' END AS author,
           record ->> 'abstract' AS abstract
    FROM (SELECT file_id, file_name, unnest(records) AS record, unnest(range(len(records))) AS record_no
          FROM {_FILES}))"""

_IS_VALID_YEAR = "regexp_full_match(year, '[0-9]{4}')"

FILE_VALIDATION_SQL = f"""
SELECT file_id, status,
       CASE WHEN status = 'ok' THEN count(record_no) END AS n_records,
       CASE WHEN status = 'ok' THEN count(record_no) FILTER ({_IS_VALID_YEAR}) END AS n_labelled,
       CASE WHEN status = 'ok' THEN count(record_no) FILTER (year IS NULL) END AS n_unlabelled,
       CASE WHEN status = 'ok' THEN count(record_no) FILTER (NOT {_IS_VALID_YEAR}) END AS n_bad_year,
       CASE WHEN status = 'ok' THEN count(record_no) FILTER (title IS NULL) END AS n_no_title
FROM {_FILES} LEFT JOIN {_RECORDS} USING (file_id)
GROUP BY file_id, status
"""

ACCEPTED_RECORDS_SQL = f"""
SELECT * EXCLUDE (file_name) REPLACE (try_cast(year AS INT) AS year)
FROM (FROM {_RECORDS} WHERE year IS NULL OR {_IS_VALID_YEAR})
"""

REJECTED_RECORDS_SQL = f"""
SELECT file_id, file_name, record_no, 'bad_year' AS reason, year AS year_text FROM {_RECORDS} WHERE NOT {_IS_VALID_YEAR}
UNION ALL
SELECT file_id, file_name, NULL, status || '_file', NULL FROM {_FILES} WHERE status <> 'ok'
"""

BLANK_FILLED_RECORDS_SQL = f"""
SELECT file_id, record_no, coalesce(entrytype, '') AS entrytype, coalesce(title, '') AS title,
       coalesce(editor, []) AS editor, coalesce(year, '') AS year, coalesce(publisher, '') AS publisher,
       coalesce(author, []) AS author, coalesce(abstract, '') AS abstract
FROM {_RECORDS}
"""

FILLED_UNION_SQL = f"""
SELECT origin, paper_id, entrytype, title, {FILLED_EDITORS} AS editor, year,
       coalesce(publisher, 'Unknown') AS publisher, author, {FILLED_ABSTRACT} AS abstract
FROM {BOTH}
"""

MEAN_SCORED_RECORDS_SQL = (
    "SELECT *, (SELECT avg(year) FROM papers_train) AS year FROM papers_test"
)
