"""Toxicity scoring with a learned lexicon and fuzzy matching for misspellings.

A cue is an exact or misspelled lexicon term. Its strength is the probability that it makes a
text toxic, and a text's score is the probability that at least one of its cues does (a noisy OR).
The context window around each match adjusts its weight: quoted or reported terms are
down-weighted, and terms directed at someone count twice.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import regex
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.llm.lexicon import STEM_MARK, Lexicon
from yearmark.llm.workers import Memo, split_words, utf8, value_udf
from yearmark.runtime import materialize_with_aggregates
from yearmark.stages import Stage

# Symbols inside a word can replace letters, as in "tr@sh". This pattern behaves the same in Java and Python.
WORD = r"[\p{L}\p{M}\p{N}]+(?:[*@$][\p{L}\p{M}\p{N}]+){0,3}"
MISSPELLED_MARK = "~"
STEM_LETTERS = 5

# Candidate term thresholds: toxic occurrence count, precision, and log-likelihood ratio.
MIN_TOXIC_USES = 3
MIN_PRECISION = 0.5
MIN_EVIDENCE = 5.0
# Selection thresholds: a candidate must explain enough toxic examples or have very high precision.
MIN_EXPLAINED_EXAMPLES, SURE_PRECISION = 1.2, 0.9
BYTES_PER_RARE_WORD = 100
MIN_STRENGTH = 0.25
# Prior (toxic, non-toxic) pseudo-counts: conservative during term selection, more permissive afterwards.
SELECTION_PRIOR = (0.02, 1.0)
STRENGTH_PRIOR = (2.4, 1.6)
EM_ITERATIONS = 200

MATCHES = "array<struct<start:int,end:int,word:string,term:string,edits:int,use:string,weight:double>>"

_WORD = regex.compile(WORD)
_QUOTE_OPEN = regex.compile(
    r"""(?<![^\s(\[])(?:["“„‘'](?!\s)|«)(?:[^"“”«»'’]|\b['’]\b)*\Z"""
)
_QUOTE_CLOSE = regex.compile(r"""[^"“”«»]*?(?:(?<!\s)["“”’'](?!\w)|»)""")
_BLOCK_QUOTE = regex.compile(r"(?m)^>[^\n]*\Z")


@dataclass(frozen=True)
class Context:
    """Settings for weighting a match by its surrounding context.

    Quotation marks are detected within `characters` of the match, and context keywords within `words`.
    """

    characters: int = 120
    words: int = 4
    quoted: float = 0.15
    reported: float = 0.35
    reporting: tuple[str, ...] = (
        "said",
        "says",
        "wrote",
        "called",
        "quoted",
        "word",
        "term",
        "insult",
        "slur",
    )
    addressing: tuple[str, ...] = ("you", "your", "yours", "yourself")

    def use_of(self, text: str, start: int, end: int) -> str:
        """Classify the term at this span as 'quoted', 'reported', 'addressed' to someone, or 'plain'."""
        before = text[max(0, start - self.characters) : start]
        after = text[end : end + self.characters]
        if _BLOCK_QUOTE.search(before) or (
            _QUOTE_OPEN.search(before) and _QUOTE_CLOSE.match(after)
        ):
            return "quoted"
        preceding = _WORD.findall(before.lower())[-self.words :]
        following = _WORD.findall(after.lower())[: self.words]
        if any(word in self.reporting for word in preceding):
            return "reported"
        return (
            "addressed"
            if any(word in self.addressing for word in preceding + following)
            else "plain"
        )

    def weigh(self, strength: float, usage: str) -> float:
        if usage == "addressed":
            return 1 - (1 - strength) ** 2
        return (
            strength
            * {"quoted": self.quoted, "reported": self.reported, "plain": 1.0}[usage]
        )


class Match(NamedTuple):
    """A word matching a lexicon term, with its code point offsets and context-adjusted weight."""

    start: int
    end: int
    word: str
    term: str
    edits: int
    use: str
    weight: float


@dataclass(eq=False, repr=False)
class ToxicityModel(Stage, Model):
    """Scores texts from (cue, strength) pairs, where `term~` is the cue for misspellings of `term`.

    `base_rate` is the score of a text with no cues, including null and empty texts.
    """

    strengths: Sequence[tuple[str, float]]
    base_rate: float = 0.0
    max_edits: int = 1
    context: Context = Context()
    text: str = "text"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add `score` and `matches`, replacing any existing columns with those names.

        Rows are scored independently and without truncation. Duplicates are preserved; empty input gives empty output.
        """
        scored = self._scored(dataset)
        return dataset.withColumns(
            {"score": scored["score"], "matches": scored["matches"]}
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return docs.filter(self._scored(docs)["score"] < threshold)

    def _scored(self, docs: DataFrame) -> Column:
        settings = dict(self.strengths), self.base_rate, self.max_edits, self.context
        score_udf = value_udf(
            docs.sparkSession,
            lambda: _Scorer(*settings),
            f"struct<score:double,matches:{MATCHES}>",
        )
        return score_udf(utf8(self.text))


class _Scorer:
    def __init__(
        self,
        strengths: Mapping[str, float],
        base_rate: float,
        max_edits: int,
        context: Context,
    ):
        self.strengths = strengths
        self.base_rate = base_rate
        self.context = context
        self.lexicon = Lexicon(
            sorted({cue.removesuffix(MISSPELLED_MARK) for cue in strengths}), max_edits
        )
        self.has_cue = Memo(self._has_cue)

    def __call__(self, data: bytes) -> tuple[float, list[Match]]:
        has_any_cue = any(map(self.has_cue.__getitem__, split_words(data)))
        matches = list(self._matches(data.decode())) if has_any_cue else []
        # Repeating a word adds no evidence, so keep only the maximum weight per (word, term).
        max_weights = {
            (match.word, match.term): match.weight
            for match in sorted(matches, key=lambda m: m.weight)
        }
        return (
            1
            - (1 - self.base_rate)
            * math.prod(1 - weight for weight in max_weights.values()),
            matches,
        )

    def _cues(self, word: str) -> list[tuple[str, int, float]]:
        matches = self.lexicon.match(word.lower())
        return [
            (term, edits, s)
            for term, edits in matches
            if (s := self.strengths.get(_format_cue(term, edits)))
        ]

    def _has_cue(self, token: bytes) -> bool:
        decoded = token.decode()
        return (
            bool(self._cues(decoded))
            if decoded.isalpha()
            else any(map(self._cues, _WORD.findall(decoded)))
        )

    def _matches(self, text: str) -> Iterator[Match]:
        for word in _WORD.finditer(text):
            if self.has_cue[word[0].encode()]:
                usage = self.context.use_of(text, *word.span())
                for term, edits, strength in self._cues(word[0]):
                    yield Match(
                        *word.span(),
                        word[0].lower(),
                        term,
                        edits,
                        usage,
                        self.context.weigh(strength, usage),
                    )


def _format_cue(term: str, edits: int) -> str:
    return term + MISSPELLED_MARK if edits else term


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    known_terms: Sequence[str] = (),
    max_examples: int = 30_000,
    max_edits: int = 1,
    context: Context = Context(),
) -> ToxicityModel:
    """Learn a lexicon and its cue strengths from the documents labelled 0 or 1 in `labels`.

    At most `max_examples` labelled rows are sampled by key hash, and all their words and stems
    associated with toxicity become lexicon candidates. `known_terms` bypass candidate
    selection. Rows with a null key or label are ignored, and examples are deduplicated.
    Without toxic examples, only the known terms are matched.
    """
    valid_labels = labels.select(
        F.col(key).alias("id"), (F.col(label).cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "id", "toxic").limit(
        max_examples
    )
    texts = docs.select(
        F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )
    examples, byte_counts = materialize_with_aggregates(
        texts.join(F.broadcast(sampled_labels), "id")
        .select("toxic", "text")
        .distinct(),
        all=F.sum(F.octet_length("text")),
        toxic=F.sum(F.when(F.col("toxic"), F.octet_length("text"))),
    )
    terms = {term.lower() for term in known_terms}
    if byte_counts["toxic"] and byte_counts["toxic"] < byte_counts["all"]:
        is_confident = _find_candidate_terms(
            examples, byte_counts["toxic"] / byte_counts["all"], byte_counts["all"]
        )
        # Words that only co-occur with abuse also correlate with toxicity, but the toxic terms explain them away.
        fit = _fit_noisy_or(
            _extract_cues(examples, list(is_confident), 0, context),
            list(is_confident),
            SELECTION_PRIOR,
        )
        selected = (fit.explained >= MIN_EXPLAINED_EXAMPLES) & (
            fit.strengths >= MIN_STRENGTH
        )
        terms |= {
            term
            for term, is_selected in zip(is_confident, selected)
            if is_selected or is_confident[term]
        }

    cues = sorted(
        terms | {_format_cue(term, 1) for term in terms if not term.endswith(STEM_MARK)}
    )
    fit = _fit_noisy_or(
        _extract_cues(examples, cues, max_edits, context), cues, STRENGTH_PRIOR
    )
    strengths = [
        (cue, float(strength))
        for cue, strength in zip(cues, fit.strengths)
        if strength >= MIN_STRENGTH
    ]
    return ToxicityModel(strengths, fit.base_rate, max_edits, context, text)


def _find_candidate_terms(
    examples: DataFrame, toxic_ratio: float, n_bytes: int
) -> dict[str, bool]:
    """Return the words and stems strongly associated with toxicity, each mapped to a high-confidence flag.

    High confidence requires more support in toxic texts than any of the sample's many rare words would get by chance.
    Support counts texts in the same length bucket once, as they may be near-duplicates.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)
    ).alias("words")
    length_bit = F.expr(
        "if(toxic, shiftleft(1L, int(4 * log2(octet_length(text)))), 0)"
    ).alias("witness")
    long_words = F.filter("words", lambda word: F.length(word) >= STEM_LETTERS)
    stems = F.transform(
        long_words,
        lambda word: F.concat(word.substr(1, STEM_LETTERS), F.lit(STEM_MARK)),
    )
    occurrences = examples.select("toxic", length_bit, words).withColumn(
        "term", F.explode(F.concat("words", stems))
    )
    counts = occurrences.groupBy("term").agg(
        F.count_if("toxic").alias("toxic"),
        F.count("*").alias("n"),
        F.bit_count(F.bit_or("witness")).alias("witnesses"),
    )

    precision = F.col("toxic") / F.col("n")
    non_toxic_part = F.coalesce(
        (1 - precision) * F.log((1 - precision) / (1 - toxic_ratio)), F.lit(0.0)
    )
    log_likelihood_ratio = F.col("n") * (
        precision * F.log(precision / toxic_ratio) + non_toxic_part
    )
    expected_false_positives = F.pow(F.lit(toxic_ratio), "witnesses") * (
        n_bytes / BYTES_PER_RARE_WORD
    )
    correlated = counts.filter(
        (F.col("toxic") >= MIN_TOXIC_USES)
        & (precision >= max(MIN_PRECISION, toxic_ratio))
    )
    significant = correlated.filter(log_likelihood_ratio >= MIN_EVIDENCE)
    is_confident = (precision >= SURE_PRECISION) & (expected_false_positives < 1)
    stats = {
        row.term: row
        for row in significant.select(
            "term", "toxic", is_confident.alias("sure")
        ).collect()
    }

    # A stem with no more toxic occurrences than one of its words would only add false positives.
    word_to_stem = {
        term: term[:STEM_LETTERS] + STEM_MARK
        for term in stats
        if not term.endswith(STEM_MARK)
    }
    redundant = {
        stem
        for word, stem in word_to_stem.items()
        if stem in stats and stats[stem].toxic == stats[word].toxic
    }
    return {term: stats[term].sure for term in sorted(stats.keys() - redundant)}


def _extract_cues(
    examples: DataFrame, cues: Sequence[str], max_edits: int, context: Context
) -> DataFrame:
    """Return (toxic, cues) per example, listing a cue once per distinct matching word not quoted or reported."""

    def to_cue_word_pair(match: Column) -> Column:
        cue = F.concat(
            match["term"], F.when(match["edits"] > 0, MISSPELLED_MARK).otherwise("")
        )
        return F.struct(cue.alias("cue"), match["word"])

    matched = ToxicityModel(
        [(cue, 1.0) for cue in cues], 0.0, max_edits, context
    ).transform(examples)
    direct_matches = F.filter(
        "matches", lambda match: match["use"].isin("plain", "addressed")
    )
    return matched.select(
        "toxic",
        F.array_distinct(F.transform(direct_matches, to_cue_word_pair))["cue"].alias(
            "cues"
        ),
    )


class _NoisyOr(NamedTuple):
    strengths: np.ndarray
    explained: np.ndarray
    base_rate: float


def _fit_noisy_or(
    examples: DataFrame, cues: Sequence[str], prior: tuple[float, float]
) -> _NoisyOr:
    """Fit a noisy-OR model by expectation-maximization over the (toxic, cues) rows of the bounded sample.

    Each iteration distributes responsibility for every toxic example among its cues. A cue's strength is then
    its responsibility per occurrence, and `explained` is its total responsibility.
    """
    rows = (
        examples.select("toxic", F.sort_array("cues").alias("cues"))
        .groupBy("toxic", "cues")
        .count()
        .collect()
    )
    rows.sort()
    cue_to_idx = {cue: i for i, cue in enumerate(cues)}
    counts = np.array([row["count"] for row in rows], float)
    toxic_counts = counts * [row.toxic for row in rows]
    row_idx = np.array([i for i, row in enumerate(rows) for _ in row.cues], int)
    cue_idx = np.array([cue_to_idx[cue] for row in rows for cue in row.cues], int)
    smoothed_counts = np.bincount(cue_idx, counts[row_idx], len(cues)) + sum(prior)

    explained = np.bincount(cue_idx, toxic_counts[row_idx], len(cues)) / 2
    base_rate = 0.01
    for _ in range(EM_ITERATIONS):
        strengths = (explained + prior[0]) / smoothed_counts
        p_non_toxic = (1 - base_rate) * np.exp(
            np.bincount(row_idx, np.log1p(-strengths)[cue_idx], len(rows))
        )
        row_weights = toxic_counts / (1 - p_non_toxic)
        explained = strengths * np.bincount(cue_idx, row_weights[row_idx], len(cues))
        base_rate = (base_rate * row_weights.sum() + 0.01) / (counts.sum() + 1)
    return _NoisyOr(
        (explained + prior[0]) / smoothed_counts, explained, float(base_rate)
    )
