"""Small test corpora. All texts are synthetic."""

import random
from itertools import product

from yearmark.runtime import create_local_dataframe

WORDS = [
    "".join(parts)
    for parts in product(["ba", "ke", "mi", "no", "pu", "sé", "ta", "vo"], repeat=4)
]

LONG_TEXT = " ".join(random.Random(0).choices(WORDS, k=70_000))

# Null and duplicate keys, duplicate rows, and texts that are null, blank, very long or contain unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Twice the same"),
    (4, "Twice the same"),
    (5, "one text"),
    (5, "another text under the same key"),
    (None, "no key at all"),
    (None, None),
    (-(2**63), "ΟΔΟΣ İ ﬁ e\u0301 語語 🙂 \x00 \u00a0\u2028\x1c\x85 \ufeff"),
    (2**63 - 1, LONG_TEXT),
    (6, "x" * 300_000),
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "set",
        "size",
        "score",
        "matches",
        "count",
        "n",
        "unit",
        "copies",
        "stays",
        "document",
        "findings",
    ),
    *(
        "rank",
        "weight",
        "tokens",
        "n_tokens",
        "token_ids",
        "start",
        "offset",
        "fingerprint",
        "lang_pred",
        "_row",
    ),
)


def corpus(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a DataFrame from `rows`, with an extra column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def random_words(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=num_words)
