"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from yearmark.plans.feature_sets_sql import term_weights

_TITLES = """(
    SELECT 'train' AS origin, paper_id, title FROM papers_train
    UNION ALL SELECT DISTINCT 'feed', arrival_id, title FROM paper_arrivals)"""

ENCODED_MESSAGE_TITLES_SQL = f"""
SELECT arrival_id, messages.paper_id, item AS term, tfidf AS value
FROM (SELECT DISTINCT arrival_id, paper_id FROM paper_arrivals) AS messages
JOIN {term_weights(_TITLES, "title", 1000)} AS weights ON origin = 'feed' AND weights.paper_id = arrival_id
"""

DAILY_MISSING_VALUES_SQL = """
SELECT sent_day, column_name, count(*) AS n_messages, count(*) FILTER (missing) AS n_null,
       n_null / n_messages AS null_share
FROM (SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
             unnest(['entrytype', 'title', 'editor', 'publisher', 'author', 'abstract']) AS column_name,
             unnest([entrytype IS NULL, title IS NULL, editor IS NULL, publisher IS NULL, author IS NULL,
                     abstract IS NULL]) AS missing
      FROM (SELECT DISTINCT * FROM paper_arrivals))
GROUP BY sent_day, column_name
"""
