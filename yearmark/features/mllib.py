"""Build an MLlib `CountVectorizerModel` from a precomputed vocabulary."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import SparkSession

SMALL_VOCABULARY_SIZE = 256


def build_count_vectorizer(
    spark: SparkSession,
    items: Sequence[str],
    input_col: str,
    output_col: str,
    binary: bool,
) -> Transformer:
    """Build a vectorizer that counts `items` in an array column. If `binary` is set, counts are capped at 1."""
    if len(items) <= SMALL_VOCABULARY_SIZE:
        return CountVectorizerModel.from_vocabulary(
            items, input_col, output_col, binary=binary
        )
    # `from_vocabulary` makes one Py4J call per item, so send a large vocabulary as a single
    # delimited string and use the public JVM constructor instead.
    separator = f"<{uuid.uuid4().hex}>"
    vocabulary = (
        getattr(spark._jvm, "java.util.regex.Pattern")
        .compile(separator)
        .split(separator.join(items), -1)
    )
    java_model = getattr(
        spark._jvm, "org.apache.spark.ml.feature.CountVectorizerModel"
    )(vocabulary)
    return CountVectorizerModel(
        java_model.setInputCol(input_col).setOutputCol(output_col)
    ).setBinary(binary)
