r"""Chat template for formatting turns into a training window and parsing them back, using only Spark SQL.

A turn is formatted as `### role:`, a newline, its text, `</turn>` and another newline.
In roles and texts, a backslash escapes each backslash, each `#` that follows a `#`, and the
slash of `</turn>`; in roles it also escapes newlines. Content therefore cannot be mistaken for a
marker, and unescaping restores the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.lists import let

OPEN, AFTER_ROLE, CLOSE = "### ", ":\n", "</turn>\n"

_ESCAPE_PATTERN = r"\\|#(?<=##)|/(?<=</)(?=turn>)"


def turn_header(role: Column | str) -> Column:
    return F.concat(
        F.lit(OPEN), _escape(role, _ESCAPE_PATTERN + r"|\n"), F.lit(AFTER_ROLE)
    )


def format_turn(role: Column | str, text: Column | str) -> Column:
    return F.concat(turn_header(role), _escape(text, _ESCAPE_PATTERN), F.lit(CLOSE))


def parse_turns(window: Column | str) -> Column:
    """Parse a window's text into its original (role, text) pairs."""
    formatted_turns = F.filter(F.split(window, CLOSE), lambda part: part != "")

    def parse_turn(fields: Column) -> Column:
        role = F.substr(fields[0], F.lit(len(OPEN) + 1))
        return F.struct(
            _unescape(role).alias("role"), _unescape(fields[1]).alias("text")
        )

    return F.transform(
        formatted_turns, lambda part: let(F.split(part, AFTER_ROLE, 2), parse_turn)
    )


def extract_loss_text(window: Column, spans: Column) -> Column:
    """Return the unescaped text covered by a window's loss mask."""
    parts = F.transform(
        spans,
        lambda span: _unescape(
            window.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return F.array_join(parts, "")


def compute_round_trip_digests(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Compute per-conversation counts and digests of the turns and loss text parsed from the windows.

    These verify that formatting neither dropped nor duplicated anything. A digest needs the whole
    conversation in one row, but only conversations with multiple windows require a shuffle.
    """
    new_turns = F.filter(parse_turns("text"), lambda _, i: i >= F.col("n_repeated"))
    parsed = F.struct(
        "offset",
        F.transform(
            new_turns,
            lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")),
        ).alias("said"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("learned"),
    )
    length = F.length("text").cast("long")
    is_single_window = (F.col("offset") == 0) & (
        F.col("n_tokens") == F.col("conversation_tokens")
    )
    single_window = windows.filter(is_single_window).select(
        key, F.array(parsed), length
    )
    multi_window = (
        windows.filter(~is_single_window)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(parsed)), F.sum(length))
    )
    conversations = single_window.union(multi_window).toDF(
        key, "windows", "formatted_chars"
    )
    turn_texts = F.flatten("windows.said")
    loss_text = F.array_join("windows.learned", "")
    return conversations.select(
        key,
        F.size(turn_texts).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )


def _escape(text: Column | str, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
