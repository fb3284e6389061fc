"""Column expressions for free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w and \b differ from this definition on accents, combining marks and non-ASCII digits.
WORD_CHARACTERS = r"\p{L}\p{N}_"
TERM_PATTERN = f"[{WORD_CHARACTERS}][{WORD_CHARACTERS}]+"

# Matches the years 1950 to 2022.
YEAR_PATTERN = "19[5-9][0-9]|20[01][0-9]|202[0-2]"

ACCENTED_LATIN = (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))


def terms(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores. Null returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


def strip_accents(text: Column | str) -> Column:
    """Replace accented Latin letters with their base letters and drop combining marks."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code)) for code in ACCENTED_LATIN
    }
    base_letters = {
        letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1
    }
    return F.regexp_replace(
        F.translate(text, "".join(base_letters), "".join(base_letters.values())),
        r"\p{Mn}",
        "",
    )


def text_length(text: Column | str, fill: str = "") -> Column:
    """Return the length of the lowercased text in code points, replacing null with `fill`."""
    return F.length(F.lower(F.coalesce(text, F.lit(fill))))


def mentions_year(text: Column | str, year_pattern: str = YEAR_PATTERN) -> Column:
    """Return 1 if the text contains a whole-word match of `year_pattern`, else 0."""
    pattern = f"(?:^|[^{WORD_CHARACTERS}])(?:{year_pattern})(?![{WORD_CHARACTERS}])"
    return F.coalesce(text, F.lit("")).rlike(pattern).cast("int")
