"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams that two texts share, for all n up to a limit (a blended
spectrum presence kernel), normalized so that self-similarity is 1. Under the Nystrom approximation,
each language's one-vs-rest decision function is a weighted sum of kernel values against a few landmark
texts. The weights are fitted on all examples, from sums aggregated on the executors.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearmark.llm.workers import (
    CHUNK_BYTES,
    SLICE_ROWS,
    batch_udf,
    sorted_distinct,
    utf8,
    value_udf,
)
from yearmark.operators.linalg import accumulate
from yearmark.runtime import create_local_dataframe, materialize
from yearmark.stages import Stage

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_LANDMARKS_PER_LANGUAGE = 4
NGRAM_HASH_BITS = 20
TEXTS_PER_MATMUL = 32

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTER_BYTES = (string.digits + string.punctuation + string.whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


def hash_ngrams(data: bytes, max_n: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the full text, ignoring case and punctuation."""
    text = f" {data.translate(_NON_LETTERS_TO_SPACES).decode().lower()} "
    unique_hashes = np.empty(0, np.uint32)
    for start in range(0, len(text), CHUNK_BYTES):
        code_points = np.frombuffer(
            text[start : start + CHUNK_BYTES + max_n - 1].encode("utf-32-le"), np.uint32
        )
        hash_arrays = [unique_hashes]
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for n in range(max_n):
            hashes = (hashes[:-1] + code_points[n:]) * _HASH_MULTIPLIER
            hash_arrays.append(hashes >> (32 - NGRAM_HASH_BITS))
        unique_hashes = sorted_distinct(np.concatenate(hash_arrays))
    return unique_hashes


class _NgramProjector:
    """Multiplies L2-normalized n-gram presence vectors by a matrix with one row per entry in `ngrams`."""

    def __init__(self, ngrams: np.ndarray, rows: Callable[[np.ndarray], np.ndarray]):
        self.n_grams, self.rows = len(ngrams), rows
        self.row_of = np.full(1 << NGRAM_HASH_BITS, len(ngrams), np.int32)
        self.row_of[ngrams] = np.arange(len(ngrams))

    def __call__(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        starts = range(0, len(ngram_sets), TEXTS_PER_MATMUL)
        return np.vstack(
            [
                self._block(ngram_sets[start : start + TEXTS_PER_MATMUL])
                for start in starts
            ]
        )

    def _block(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        row_indices = self.row_of[np.concatenate(ngram_sets)]
        # Load only the matrix rows these texts use; out-of-vocabulary n-grams map to one extra column.
        row_mask = np.zeros(self.n_grams + 1, bool)
        row_mask[row_indices], row_mask[-1] = True, True
        matrix = self.rows(np.flatnonzero(row_mask[:-1]))
        presence = np.zeros((len(ngram_sets), len(matrix) + 1), matrix.dtype)
        presence[
            np.repeat(np.arange(len(ngram_sets)), sizes),
            np.cumsum(row_mask)[row_indices] - 1,
        ] = 1
        return presence[:, :-1] @ matrix / np.sqrt(sizes)[:, None]


@dataclass(eq=False, repr=False)
class LanguageModel(Stage, Model):
    """Fitted language classifier. `weights` has one row per landmark n-gram and one column per language.

    `weights` is the landmark presence matrix times the fitted coefficients, so a single matrix product
    is equivalent to computing all kernel values and then weighting them.
    """

    languages: Sequence[str]
    grams: np.ndarray
    weights: np.ndarray
    longest: int
    text: str = "text"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` in [0, 1], replacing existing columns with those names.

        Predicts 'und' with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically. Rows are scored independently, so empty input produces empty output.
        """
        languages = self.languages
        ngrams = self.grams
        weights = self.weights
        max_n = self.longest

        def build_predictor() -> Callable[[list[bytes]], list[tuple[str, float]]]:
            projector = _NgramProjector(ngrams, weights.__getitem__)

            def predict(data: bytes, raw_scores: np.ndarray) -> tuple[str, float]:
                if not languages or not any(map(str.isalpha, data.decode())):
                    return UNDETERMINED, 0.0
                clipped_scores = raw_scores.clip(0)
                return languages[raw_scores.argmax()], clipped_scores.max() / max(
                    1.0, clipped_scores.sum()
                )

            def predict_batch(texts: list[bytes]) -> list[tuple[str, float]]:
                # Round off floating-point noise, which depends on the other texts in the block.
                return list(
                    map(
                        predict,
                        texts,
                        projector([hash_ngrams(data, max_n) for data in texts]).round(
                            9
                        ),
                    )
                )

            return predict_batch

        prediction = batch_udf(
            dataset.sparkSession,
            build_predictor,
            "struct<language:string,score:double>",
        )(utf8(self.text))
        return dataset.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )


def fit_languages(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_n: int = 4,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_examples: int = 12_000,
) -> LanguageModel:
    """Fit a classifier for the languages in the `label` column, using n-grams of up to `max_n` characters.

    At most `max_examples` full texts are sampled by hash, with an equal quota per language, and
    `landmarks` of them form the model's basis. Rows with a null label or a null or empty text are
    dropped, and duplicate texts count once. With no examples, the model has no languages.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(label).cast("string").alias("language"), F.col(text).alias("text")
    ).dropna()
    languages, examples = _sample_examples(
        rows.filter(F.col("text") != ""), max_examples
    )
    if not languages:
        return LanguageModel((), np.empty(0, np.int32), np.empty((0, 0)), max_n, text)

    ngrams_udf = value_udf(
        spark,
        lambda: lambda data: hash_ngrams(data, max_n).view(np.int32),
        "array<int>",
    )
    n_partitions = spark.sparkContext.defaultParallelism
    examples = examples.repartition(n_partitions, "class", "place")
    examples = materialize(
        examples.select("class", "place", ngrams_udf(utf8("text")).alias("grams"))
    )
    landmarks_df = examples.filter(
        F.col("place") <= max(MIN_LANDMARKS_PER_LANGUAGE, landmarks // len(languages))
    )
    landmark_ngrams = _to_ngram_arrays(
        landmarks_df.toArrow().sort_by(
            [("class", "ascending"), ("place", "ascending")]
        )["grams"]
    )
    ngrams, bitmaps = _build_presence_bitmaps(landmark_ngrams)
    scale = 1 / np.sqrt([len(landmark) for landmark in landmark_ngrams])
    one_hot = np.eye(len(languages))

    def accumulate_batch(
        acc: np.ndarray,
        batch: pa.RecordBatch,
        landmark_index: tuple[np.ndarray, np.ndarray],
    ) -> None:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            chunk = batch.slice(start, SLICE_ROWS)
            kernels = _compute_kernel_matrix(
                _to_ngram_arrays(chunk["grams"]), *landmark_index, scale
            )
            acc += kernels.T @ np.hstack([kernels, one_hot[chunk["class"].to_numpy()]])

    sums = accumulate(
        examples.coalesce(n_partitions),
        n_partitions,
        (len(scale), len(scale) + len(languages)),
        accumulate_batch,
        (ngrams, bitmaps),
    )
    normal_matrix = sums[:, : len(scale)] + ridge * _compute_kernel_matrix(
        landmark_ngrams, ngrams, bitmaps, scale
    )
    coefficients = np.linalg.lstsq(normal_matrix, sums[:, len(scale) :], rcond=1e-12)[0]
    weights = np.zeros((len(ngrams), len(languages)))
    for landmark, coefficient in zip(landmark_ngrams, coefficients * scale[:, None]):
        weights[np.searchsorted(ngrams, landmark)] += coefficient
    return LanguageModel(languages, ngrams, weights, max_n, text)


def _sample_examples(
    rows: DataFrame, max_examples: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted language names and a stratified sample as (class, place, text), ranked by hash.

    Texts are sampled before the shuffle, so only about the requested number are shuffled.
    """
    counts = (
        rows.groupBy("language")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    counts.sort()
    quota = max(1, max_examples // max(1, len(counts)))
    fractions = [
        (language, class_id, 1.25 * quota / max(1, n))
        for class_id, (language, n) in enumerate(counts)
    ]
    fractions = F.broadcast(
        create_local_dataframe(
            rows.sparkSession, fractions, "language string, class int, share double"
        )
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    sampled_df = (
        rows.join(fractions, "language")
        .filter(uniform_hash < F.col("share"))
        .select("class", "text")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("class").orderBy(uniform_hash, "text")
    )
    return tuple(language for language, _ in counts), sampled_df.withColumn(
        "place", rank
    ).filter(F.col("place") <= quota)


def _to_ngram_arrays(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [ngrams.values.to_numpy() for ngrams in lists]


def _build_presence_bitmaps(
    ngram_sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and, for each one, a bitmap of the sets that contain it."""
    ngrams = sorted_distinct(np.concatenate(ngram_sets))
    bitmaps = np.zeros((len(ngrams), (len(ngram_sets) + 7) // 8), np.uint8)
    for i, ngram_set in enumerate(ngram_sets):
        bitmaps[np.searchsorted(ngrams, ngram_set), i // 8] |= 128 >> i % 8
    return ngrams, bitmaps


def _compute_kernel_matrix(
    ngram_sets: Sequence[np.ndarray],
    ngrams: np.ndarray,
    bitmaps: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Compute the kernel value between each text and each landmark."""

    def unpack_landmark_rows(row_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitmaps[row_indices], axis=1, count=len(scale)).astype(
            np.float32
        )

    return _NgramProjector(ngrams, unpack_landmark_rows)(ngram_sets) * scale
