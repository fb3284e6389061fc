"""Detect and redact credentials using pattern and proximity matching in pure Spark SQL.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported wherever they match. Weak ones, such as a user name, a short password or a host, are
reported only if a complementary part occurs nearby in the same scope, which is a paragraph or a
`[section]` of a configuration file.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearmark.functions.lists import let
from yearmark.runtime import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"

FINDINGS_TYPE = "array<struct<kind:string,role:string,start:int,value_start:int,end:int,linked:array<string>>>"


@dataclass(frozen=True)
class CredentialRule:
    """Detection rule for one kind of credential part. Matches of `pattern` are leftmost and non-overlapping.

    The pattern's only capture group is the value, which must end the match. A match is valid only if its
    value also matches `value_needs`. `hint` is a cheap prefilter regex that must match whenever `pattern` does.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    value_needs: str = ""
    hint: str = ""

    def occurs_in(self, text: Column) -> Column:
        return (
            text.rlike(self.hint) & text.rlike(self.pattern)
            if self.hint
            else text.rlike(self.pattern)
        )

    @property
    def is_sensitive(self) -> bool:
        """Whether matched values are redacted. Other parts only reveal what a secret is used for."""
        return self.strong or self.role == SECRET


def _make_assignment_rule(
    kind: str,
    role: str,
    strong: bool,
    key_pattern: str,
    value_pattern: str,
    value_needs: str = "",
) -> CredentialRule:
    return CredentialRule(
        kind,
        role,
        strong,
        rf"""(?i){key_pattern}["']?\x20*[:=]\x20*["']?({value_pattern})""",
        value_needs,
        "[:=]",
    )


RULES = (
    _make_assignment_rule(
        "assign",
        SECRET,
        True,
        "(?:password|passwd|secret|token|api_?key)",
        "[A-Za-z0-9+/_.=-]+",
        ".{6}",
    ),
    CredentialRule("access", IDENTIFIER, True, "(AKIA[A-Z0-9]{16,})"),
    CredentialRule("hex", SECRET, True, "([0-9a-f]{24,})"),
    _make_assignment_rule(
        "passphrase",
        SECRET,
        False,
        "(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret)",
        r"""[^\s"',;]+""",
    ),
    CredentialRule("url_password", SECRET, False, r"://[^\s:/@]*+:([^\s/@]++)(?=@)"),
    CredentialRule(
        "blob",
        SECRET,
        False,
        "([A-Za-z0-9+/_-]{32,}+={0,2})",
        "^(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
    ),
    _make_assignment_rule(
        "account",
        IDENTIFIER,
        False,
        "(?<![a-z])(?:user(?:name)?|login|uid|account|(?:client|key)_?id)",
        r"[\w.@+-]+",
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        False,
        r"\b([A-Za-z][A-Za-z0-9+]{1,15}://(?:[^\s/@]*+@)?[\w.-]+(?::[0-9]+)?)",
        hint="://",
    ),
    _make_assignment_rule(
        "host",
        ENDPOINT,
        False,
        "(?<![a-z])(?:host(?:name)?|server|endpoint)",
        r"[\w.-]++(?::[0-9]+)?(?!://)",
    ),
    CredentialRule(
        "address", ENDPOINT, False, r"\b((?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5})\b"
    ),
)

_SCOPE_BOUNDARY_RULE = CredentialRule(
    "boundary", BOUNDARY, False, r"(\n[\x20\t\r]*+(?:\n|\[[\w .-]++\]))"
)


def find_credentials(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    reach: int = 200,
    rules: Sequence[CredentialRule] = RULES,
) -> DataFrame:
    """Return the `key` and `findings` of each input row, with findings sorted by start offset, then rule order.

    Each finding has a kind, a role, zero-based `start`, `value_start` and exclusive `end` offsets in code
    points, and the roles of the complementary parts `linked` to it within `reach` code points.
    Null and empty texts have no findings. Rows with null or duplicate keys each get the findings for their
    own text. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = _with_document_key(docs, key, text)
    findings_df = _link_candidates(
        _extract_candidates(
            keyed_docs.filter(_may_contain_credentials(F.col("text"), rules)), rules
        ),
        rules,
        reach,
    )
    findings = F.coalesce("findings", F.array().cast(FINDINGS_TYPE)).alias("findings")
    return (
        keyed_docs.select("document")
        .join(findings_df, "document", "left")
        .select(F.col("document.id").alias(key), findings)
    )


def redact_credentials(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    mark: str = "<redacted>",
    reach: int = 200,
    rules: Sequence[CredentialRule] = RULES,
) -> DataFrame:
    """Replace each secret and strong identifier with `mark`, preserving all rows and columns of `docs`.

    Overlapping values get a single `mark`. Null texts and texts without findings are unchanged, and empty input
    returns no rows. Every text is prefiltered once, and only those matching a sensitive pattern are shuffled.
    """
    flagged_docs = materialize(
        docs.select(
            F.struct("*").alias("row"),
            _may_contain_credentials(F.col(text), rules).alias("suspect"),
        )
    )
    suspect_docs, clean_docs = (
        flagged_docs.filter(condition).select("row.*")
        for condition in ("suspect", "not suspect")
    )
    suspect_docs = materialize(
        _with_document_key(suspect_docs, key, text, F.struct("*").alias("row"))
    )
    findings_df = _link_candidates(
        _extract_candidates(suspect_docs, rules), rules, reach
    )
    sensitive_findings = F.filter(
        "findings",
        lambda finding: finding["kind"].isin(
            [rule.kind for rule in rules if rule.is_sensitive]
        ),
    )
    redacted_text = F.coalesce(
        _redact_findings(F.col("text"), sensitive_findings, mark), "text"
    )
    redacted_docs = suspect_docs.join(findings_df, "document", "left").select(
        F.col("row").withField(text, redacted_text).alias("row")
    )
    return clean_docs.union(redacted_docs.select("row.*"))


def _with_document_key(
    docs: DataFrame, key: str, text: str, *extra_cols: Column
) -> DataFrame:
    """Build a composite key from `key` and the text's hash. It is never null and spreads duplicate texts across tasks."""
    document_key = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("content"))
    return docs.select(
        document_key.alias("document"), F.col(text).alias("text"), *extra_cols
    )


def _may_contain_credentials(text: Column, rules: Sequence[CredentialRule]) -> Column:
    """Check whether a secret or strong rule matches. A text with neither cannot have findings."""
    return text.isNotNull() & reduce(
        operator.or_, [rule.occurs_in(text) for rule in rules if rule.is_sensitive]
    )


def _extract_candidates(docs: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return every candidate match with its rule index, span and scope.

    Spark SQL does not return match offsets, so they are derived from a running sum of match and gap lengths.
    """

    def extract_match_lengths(rule_index: int, rule: CredentialRule) -> Column:
        segments = F.arrays_zip(
            F.split("text", rule.pattern).alias("gap"),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match"),
            F.regexp_extract_all("text", F.lit(rule.pattern), 1).alias("value"),
        )
        return F.transform(
            F.filter(segments, lambda segment: segment["match"].isNotNull()),
            lambda segment, match_index: F.struct(
                F.lit(rule_index).alias("rule"),
                match_index.alias("place"),
                *[
                    F.length(segment[name]).alias(name)
                    for name in ("gap", "match", "value")
                ],
                segment["value"].rlike(rule.value_needs).alias("counts"),
            ),
        )

    rules = (*rules, _SCOPE_BOUNDARY_RULE)
    matches_per_rule = [
        F.when(rule.occurs_in(F.col("text")), extract_match_lengths(i, rule))
        for i, rule in enumerate(rules)
    ]
    matches = docs.select(
        "document", F.inline(F.flatten(F.array_compact(F.array(*matches_per_rule))))
    ).distinct()
    end = F.sum(F.col("gap") + F.col("match")).over(
        Window.partitionBy("document", "rule").orderBy("place")
    )
    spans = (
        matches.repartition("document")
        .withColumn("end", end.cast("int"))
        .filter("counts")
    )
    spans = spans.select(
        "document",
        "rule",
        F.lit([rule.role for rule in rules])[F.col("rule")].alias("role"),
        F.lit([rule.strong for rule in rules])[F.col("rule")].alias("strong"),
        (F.col("end") - F.col("match")).alias("start"),
        (F.col("end") - F.col("value")).alias("value_start"),
        "end",
    )
    document_window = Window.partitionBy("document")
    scoped_spans = spans.withColumns(
        {
            "scope": F.count_if(F.col("role") == BOUNDARY).over(
                document_window.orderBy("start")
            ),
            "strong_until": F.max(F.when(F.col("strong"), F.col("end"))).over(
                document_window.orderBy("value_start")
            ),
        }
    )
    is_nonredundant = F.col("strong") | (
        F.col("end") > F.coalesce("strong_until", F.lit(0))
    )
    return materialize(
        scoped_spans.filter((F.col("role") != BOUNDARY) & is_nonredundant).drop(
            "strong_until"
        )
    )


def _link_candidates(
    candidates: DataFrame, rules: Sequence[CredentialRule], reach: int
) -> DataFrame:
    """Collect each document's strong candidates, plus weak ones with a complementary candidate nearby.

    Uses a range join with bins narrower than any candidate's search range. A range therefore overlaps a bin's
    bounding interval only if it overlaps one of its candidates, so each bin is aggregated to one row per role.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / (reach + 1)), F.floor(end / (reach + 1)))
        )

    start, end = F.col("start"), F.col("end")
    bin_bounds = (
        candidates.withColumn("bin", explode_bins(start, end))
        .groupBy(
            F.struct("document", "scope", "bin").alias("place"),
            F.col("role").alias("other_role"),
        )
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    is_same_bin = F.struct("document", "scope", "bin") == F.col("place")
    is_nearby = (F.col("other_start") <= end + reach) & (
        F.col("other_end") >= start - reach
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("other_role") == SECRET)
    linked = (
        candidates.withColumn("bin", explode_bins(start - reach, end + reach))
        .join(bin_bounds, is_same_bin & is_nearby & is_complementary, "left")
        .groupBy(*candidates.columns)
        .agg(F.sort_array(F.collect_set("other_role")).alias("linked"))
        .filter(F.col("strong") | (F.size("linked") > 0))
    )
    kind = F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind")
    finding = F.struct(kind, "role", "start", "value_start", "end", "linked").alias(
        "finding"
    )
    sorted_findings = F.sort_array(F.collect_list(F.struct("start", "rule", finding)))[
        "finding"
    ]
    return materialize(
        linked.groupBy("document").agg(sorted_findings.alias("findings"))
    )


def _redact_findings(text: Column, findings: Column, mark: str) -> Column:
    """Redact the findings' values by joining the text segments between them with `mark`.

    With starts and ends sorted independently, no value covers the gap between the i-th end and the next
    start. Segments are sliced from UTF-32, whose fixed width allows constant-time indexing.
    """
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(findings["end"])).alias(
        "start"
    )
    gap_ends = F.concat(
        F.sort_array(findings["value_start"]), F.array(F.length(text))
    ).alias("end")

    def drop_empty_inner_gaps(gaps: Column) -> Column:
        return F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(gaps) - 1),
        )

    def extract_segment(utf32: Column, gap: Column) -> Column:
        byte_order_mark = F.lit(b"\x00\x00\xfe\xff")
        code_units = utf32.substr(4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"]))
        return F.decode(F.concat(byte_order_mark, code_units), "UTF-32")

    gaps = let(F.arrays_zip(gap_starts, gap_ends), drop_empty_inner_gaps)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.array_join(
            F.transform(gaps, lambda gap: extract_segment(utf32, gap)), mark
        ),
    )
