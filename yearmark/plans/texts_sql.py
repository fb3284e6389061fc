"""DuckDB reference queries for the text encoders."""

from yearmark.plans.feature_sets_sql import (
    BOTH,
    FILLED_ABSTRACT,
    TRAIN,
    term_weights,
    terms,
)

TITLE_TOKENS_SQL = f"""
SELECT paper_id, tokens, list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS content_tokens
FROM (SELECT paper_id, {terms("title")} AS tokens, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
      FROM papers_train)
"""

ABSTRACT_TERM_COUNTS_SQL = f"""
SELECT origin, paper_id, item AS term, (dense_rank() OVER (ORDER BY item) - 1)::INT AS slot, n::INT AS n
FROM {term_weights(BOTH, FILLED_ABSTRACT, 1000)}
"""

PRUNED_VOCABULARY_SQL = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS slot, count(DISTINCT paper_id) AS df,
       count(*) AS occurrences
FROM (SELECT paper_id, unnest({terms("abstract")}) AS term FROM papers_train)
WHERE term NOT IN (FROM stop_words)
GROUP BY term
HAVING df BETWEEN 2 AND 0.95 * (SELECT count(*) FROM papers_train)
"""

TITLE_TFIDF_SQL = f"""
SELECT origin, paper_id, item AS term, idf, tfidf AS value FROM {term_weights(BOTH, "title", 1000)}
"""

TITLE_UNIT_COUNTS_SQL = f"SELECT paper_id, item AS term, unit AS value FROM {term_weights(TRAIN, 'title', 2000)}"
