"""Intermediate results kept in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..session import ship_package
from ..sources.sinks import checkpointed

__all__ = ["checkpointed", "map_batches", "unused_name"]


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def map_batches(df: DataFrame, task: Task, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable in the executors' Python."""
    ship_package(df.sparkSession)
    return df.mapInArrow(task, schema)
