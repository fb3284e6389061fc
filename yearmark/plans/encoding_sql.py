"""DuckDB reference queries for the categorical, name list and numeric encoding jobs."""

from yearmark.plans.feature_sets_sql import (
    ABSTRACT_LENGTH,
    AUTHOR_COUNT,
    BOTH,
    EDITOR_COUNT,
    FILLED_EDITORS,
    indicator_block,
    joined,
    mentions_year,
)

# Each training paper's six record columns unpivoted to strings, with the column name and position.
RECORD_VALUES = f"""(
    SELECT paper_id, year, place, block, coalesce(text, '') AS item
    FROM (SELECT paper_id, year, unnest(range(6)) AS place,
                 unnest(['entrytype', 'title', 'editor', 'publisher', 'author', 'abstract']) AS block,
                 unnest([entrytype, title, {joined("editor")}, publisher, {joined("author")}, abstract]) AS text
          FROM papers_train))"""


def _name_indicators(names_expr: str, min_count: int) -> str:
    return f"""
WITH hits AS (
    SELECT *, (dense_rank() OVER (ORDER BY item) - 1)::INT AS slot FROM {indicator_block(BOTH, "", names_expr, min_count)}),
lists AS (
    SELECT origin, paper_id, list(item ORDER BY slot) AS found, list(slot ORDER BY slot) AS places
    FROM hits GROUP BY origin, paper_id)
SELECT origin, paper_id, coalesce(found, []) AS names, coalesce(places, []) AS slots,
       (SELECT count(DISTINCT item) FROM hits)::INT AS width
FROM {BOTH} LEFT JOIN lists USING (origin, paper_id)
"""


AUTHOR_INDICATORS_SQL = _name_indicators("author", 25)

EDITOR_INDICATORS_SQL = _name_indicators(FILLED_EDITORS, 5)

SCALAR_FEATURES_SQL = f"""
SELECT origin, paper_id, {AUTHOR_COUNT} AS author_count, {EDITOR_COUNT} AS editor_count,
       {ABSTRACT_LENGTH} AS abstract_length,
       {mentions_year("title")} AS year_in_title, {mentions_year("abstract")} AS year_in_abstract,
       if(entrytype = 'article', author_count, 0) AS authors_article,
       if(entrytype = 'inproceedings', author_count, 0) AS authors_inproceedings,
       if(entrytype = 'proceedings', author_count, 0) AS authors_proceedings,
       {joined("author")} AS author_text
FROM {BOTH}
"""

ONE_HOT_CATEGORIES_SQL = f"""
SELECT origin, paper_id, block, block || '_' || item AS feature,
       (dense_rank() OVER (PARTITION BY block ORDER BY item) - 1)::INT AS slot,
       count(DISTINCT item) OVER (PARTITION BY block)::INT AS width
FROM ({indicator_block(BOTH, "entrytype", "[entrytype]")}
      UNION ALL {indicator_block(BOTH, "publisher", "[coalesce(publisher, 'Unknown')]")})
"""

ONE_HOT_COLUMNS_SQL = f"""
SELECT paper_id, block, (dense_rank() OVER (ORDER BY place, item) - 1)::INT AS slot FROM {RECORD_VALUES}
"""

ENTRYTYPE_TOTALS_SQL = f"""
SELECT origin, entrytype AS item, (dense_rank() OVER (ORDER BY entrytype) - 1)::INT AS slot, count(*) AS total
FROM {BOTH} WHERE entrytype IS NOT NULL
GROUP BY origin, entrytype
"""

UNIFORM_BINS_SQL = f"""
WITH measured AS (
    SELECT origin, paper_id, unnest(['author_count', 'editor_count', 'abstract_length']) AS feature,
           unnest([{AUTHOR_COUNT}, {EDITOR_COUNT}, {ABSTRACT_LENGTH}]) AS value
    FROM {BOTH}),
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM measured WHERE origin = 'train' GROUP BY feature)
SELECT origin, paper_id, feature, value,
       CASE WHEN hi > lo THEN least(19, greatest(0, 20 * (value - lo) // (hi - lo))) ELSE 0 END::INT AS bin
FROM measured LEFT JOIN ranges USING (feature)
"""
