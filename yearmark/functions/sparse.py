"""Sparse feature rows, as lists of (slot, item, value) cells, as `slots` and `values`, or as vectors.

A vector is MLlib's, or else a plain struct of the same fields, which SQL builds natively at any width.
All models of this package take both.
"""

from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from yearmark.functions.lists import let

CELLS_TYPE = "array<struct<slot:int,item:string,value:double>>"
VECTOR_STRUCT_TYPE = (
    "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
)


def cell(slot: Column, item: Column, value: Column) -> Column:
    return F.struct(
        slot.cast("int").alias("slot"),
        item.alias("item"),
        value.cast("double").alias("value"),
    )


def empty_cells() -> Column:
    return F.array().cast(CELLS_TYPE)


def map_values(cells: Column, change: Callable[[Column], Column]) -> Column:
    return F.transform(cells, lambda c: cell(c["slot"], c["item"], change(c["value"])))


def drop_zeros(cells: Column) -> Column:
    """Leave out the cells whose value is zero or null."""
    return F.filter(cells, lambda c: c["value"] != 0)


def l2_normalize(cells: Column) -> Column:
    """Scale cells so that their squares sum to 1."""
    length = F.aggregate(
        cells, F.lit(0.0), lambda total, c: total + c["value"] * c["value"], F.sqrt
    )
    return let(length, lambda divisor: map_values(cells, lambda value: value / divisor))


def vector_struct(slots: Column, values: Column, width: int) -> Column:
    """A plain vector from ascending slots and their values."""
    return F.struct(F.lit(0), F.lit(width), slots, values).cast(VECTOR_STRUCT_TYPE)


def sparse_vector(slots: Column, values: Column, width: int) -> Column:
    """An MLlib vector from ascending slots and their values.

    SQL has no cast to the vector type, but its JSON reader can produce one,
    which keeps the rows in the JVM.
    """
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(
        F.to_json(F.struct(vector_struct(slots, values, width).alias("vector"))), schema
    )["vector"]


def with_mllib_vector(df: DataFrame) -> DataFrame:
    """The same rows, with `features` that MLlib's own stages can read."""
    if isinstance(df.schema["features"].dataType, VectorUDT):
        return df
    width = vector_width(df)
    converted = df.withColumn("features", sparse_vector(*feature_parts(df), width))
    return converted.withMetadata("features", width_metadata(width))


def vector_parts(vector: Column | str) -> tuple[Column, Column]:
    """The stored slots and values of a sparse or dense MLlib vector."""
    fields = F.unwrap_udt(vector)
    slots = F.coalesce(fields["indices"], F.transform(fields["values"], lambda _, i: i))
    return slots.alias("slots"), fields["values"].alias("values")


def feature_parts(df: DataFrame) -> tuple[Column, Column]:
    """The stored `slots` and `values` of a table's `features`, whichever kind of vector they are."""
    if isinstance(df.schema["features"].dataType, VectorUDT):
        return vector_parts("features")
    return F.col("features.indices").alias("slots"), F.col("features.values").alias(
        "values"
    )


def explode_parts(slots: Column, values: Column) -> Column:
    """A generator of one (slot, value) row per entry of a sparse row."""
    return F.inline(F.arrays_zip(slots.alias("slot"), values.alias("value")))


def explode_features(df: DataFrame) -> Column:
    """A generator of one (slot, value) row per stored entry of a table's `features`."""
    return explode_parts(*feature_parts(df))


def explode_sparse_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """Rows with `slots` and `values` as one row (`keep`..., slot, value) per entry."""
    return rows.select(*keep, explode_parts(F.col("slots"), F.col("values")))


def width_metadata(width: int) -> dict:
    """The column metadata in which MLlib looks for a vector's width."""
    return {"ml_attr": {"num_attrs": width}}


def vector_width(df: DataFrame, column: str = "features") -> int:
    """The width of a vector column, from its metadata or else from one row."""
    declared = df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")
    if declared is not None:
        return declared
    row = df.select(column).first()
    return row[0].size if row else 0
