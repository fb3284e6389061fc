"""Persistence for this package's `pyspark.ml` stages, which are dataclasses serialized field by field.

These stages can be used in `Pipeline` and `PipelineModel` alongside built-in MLlib stages.
"""

import dataclasses
import importlib
import json
from typing import Any

import numpy as np
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from yearmark.sources import files

TRUSTED_PACKAGES = ("yearmark.", "pyspark.ml.")


class Stage(MLWritable, MLReadable):
    """Persistence mixin for an `Estimator` or `Model` declared with `@dataclass(eq=False)`."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        files.create_text(
            self.sparkSession,
            f"{path}/stage.json",
            json.dumps(_serialize(self.stage, f"{path}/data")),
        )


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        serialized = json.loads(
            files.read_text(self.sparkSession, f"{path}/stage.json")
        )
        return _deserialize(self.sparkSession, serialized, f"{path}/data")


def _serialize(value: Any, path: str) -> Any:
    """Convert a value to a JSON-serializable form. DataFrames and MLlib stages are saved separately under `path`."""
    class_name = f"{type(value).__module__}.{type(value).__name__}"
    if dataclasses.is_dataclass(value):
        names = [field.name for field in dataclasses.fields(value)]
        return {
            "class": class_name,
            "fields": {n: _serialize(getattr(value, n), f"{path}/{n}") for n in names},
        }
    if isinstance(value, MLWritable):
        value.save(path)
        return {"class": class_name}
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return {"table": "parquet"}
    if isinstance(value, np.ndarray):
        return {
            "array": value.tolist(),
            "dtype": value.dtype.name,
            "shape": value.shape,
        }
    if isinstance(value, list | tuple):
        return [_serialize(item, f"{path}/{i}") for i, item in enumerate(value)]
    return value


def _deserialize(spark: SparkSession, serialized: Any, path: str) -> Any:
    match serialized:
        case {"class": name, "fields": fields}:
            return _import_class(name)(
                **{
                    n: _deserialize(spark, field, f"{path}/{n}")
                    for n, field in fields.items()
                }
            )
        case {"class": name}:
            return _import_class(name).load(path)
        case {"table": file_format}:
            return spark.read.load(path, file_format)
        case {"array": values, "dtype": dtype, "shape": shape}:
            return np.array(values, dtype).reshape(shape)
        case list():
            return tuple(
                _deserialize(spark, item, f"{path}/{i}")
                for i, item in enumerate(serialized)
            )
    return serialized


def _import_class(qualified_name: str) -> type:
    if not qualified_name.startswith(TRUSTED_PACKAGES):
        raise ValueError(f"a stored stage may not refer to {qualified_name}")
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)
