"""DuckDB SQL fragments for the shared derived columns and feature sets, used to build the reference queries."""

TRAIN = "(SELECT 'train' AS origin, * FROM papers_train)"
BOTH = f"({TRAIN} UNION ALL BY NAME SELECT 'test' AS origin, * FROM papers_test)"

AUTHOR_COUNT = "coalesce(len(author), 0)::INT"
EDITOR_COUNT = "coalesce(len(editor), 0)::INT"
ABSTRACT_LENGTH = "length(lower(coalesce(abstract, 'no_abstract')))::INT"
FILLED_ABSTRACT = "coalesce(abstract, 'no_abstract')"
FILLED_EDITORS = "coalesce(editor, ['Unknown'])"


def terms(text_expr: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"


def joined(names_expr: str) -> str:
    return f"coalesce(list_aggregate({names_expr}, 'string_agg', ','), '')"


def mentions_year(text_expr: str) -> str:
    is_year = "regexp_full_match(term, '[0-9]{4}') AND term BETWEEN '1950' AND '2022'"
    return f"(len(list_filter({terms(text_expr)}, lambda term: {is_year})) > 0)::INT"


def indicator_block(
    relation: str, block: str, names_expr: str, min_count: int = 1
) -> str:
    """Build a subquery of (origin, paper_id, block, item, value) for names that occur at least `min_count` times."""
    return f"""(
    SELECT DISTINCT origin, paper_id, '{block}' AS block, item, 1.0::DOUBLE AS value
    FROM (SELECT origin, paper_id, unnest({names_expr}) AS item FROM {relation})
    WHERE item IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY item) >= {min_count})"""


def number_block(relation: str, block: str, value_expr: str) -> str:
    return f"""(
    SELECT origin, paper_id, '{block}' AS block, '' AS item, {value_expr}::DOUBLE AS value
    FROM {relation} WHERE {value_expr} <> 0)"""


def term_weights(relation: str, text_expr: str, vocab_size: int | None) -> str:
    """Build a subquery of each paper's terms with `n` (count), `unit` (L2-normalized count), `idf` and `tfidf`.

    Keeps the `vocab_size` most frequent training terms, excluding stop words. If `vocab_size` is None,
    keeps all training terms, including stop words.
    """
    top_terms_clause = f"AND item NOT IN (FROM stop_words) GROUP BY item ORDER BY sum(n) DESC, item LIMIT {vocab_size}"
    return f"""(
    WITH counts AS (
        SELECT origin, paper_id, item, count(*) AS n
        FROM (SELECT origin, paper_id, unnest({terms(text_expr)}) AS item FROM {relation})
        GROUP BY ALL),
    vocabulary AS (
        SELECT item, ln((1 + (SELECT count(*) FROM papers_train)) / (1 + count(*))) + 1 AS idf
        FROM counts WHERE origin = 'train' {top_terms_clause if vocab_size else "GROUP BY item"})
    SELECT *, n / sqrt(sum(n * n) OVER paper) AS unit, n * idf / sqrt(sum(pow(n * idf, 2)) OVER paper) AS tfidf
    FROM counts JOIN vocabulary USING (item)
    WINDOW paper AS (PARTITION BY origin, paper_id))"""


def term_block(
    relation: str, block: str, text_expr: str, vocab_size: int | None, weight_col: str
) -> str:
    weights = term_weights(relation, text_expr, vocab_size)
    return f"(SELECT origin, paper_id, '{block}' AS block, item, {weight_col}::DOUBLE AS value FROM {weights})"


STANDARD_FEATURES = f"""(
    {indicator_block(TRAIN, "entrytype", "[entrytype]")}
    UNION ALL {indicator_block(TRAIN, "publisher", "[coalesce(publisher, 'Unknown')]")}
    UNION ALL {indicator_block(TRAIN, "author", "author", 50)}
    UNION ALL {number_block(TRAIN, "author_count", AUTHOR_COUNT)}
    UNION ALL {term_block(TRAIN, "title", "title", 500, "tfidf")}
    UNION ALL {term_block(TRAIN, "abstract", "abstract", 500, "tfidf")})"""

# One row per training paper and standard feature, with explicit zeros.
DENSE_STANDARD_FEATURES = f"""(
    WITH features AS MATERIALIZED {STANDARD_FEATURES},
    grid AS (
        SELECT paper_id, unnest((SELECT list(DISTINCT {{block: block, item: item}}) FROM features), recursive := true)
        FROM papers_train)
    SELECT paper_id, block, item, coalesce(value, 0) AS value
    FROM grid LEFT JOIN features USING (paper_id, block, item))"""

FINAL_FEATURES = f"""(
    {indicator_block(BOTH, "entrytype", "[entrytype]")}
    UNION ALL {indicator_block(BOTH, "publisher", "[coalesce(publisher, 'Unknown')]")}
    UNION ALL {indicator_block(BOTH, "author", "author", 25)}
    UNION ALL {number_block(BOTH, "author_count", AUTHOR_COUNT)}
    UNION ALL {term_block(BOTH, "title", "title", 1000, "tfidf")}
    UNION ALL {term_block(BOTH, "abstract", FILLED_ABSTRACT, 1000, "n")}
    UNION ALL {number_block(BOTH, "abstract_length", ABSTRACT_LENGTH)}
    UNION ALL {indicator_block(BOTH, "editor", FILLED_EDITORS, 5)}
    UNION ALL {number_block(BOTH, "editor_count", EDITOR_COUNT)})"""
