"""Streaming reads of raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admart.sources.tables import read_declared


def _is_local_file(path: str) -> bool:
    return "://" not in path and os.path.isfile(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files at ``path`` bound to ``schema``.

    ``path`` is a folder that receives files, or a single file (read as the
    one file of its folder). Every declared column must exist in the files
    already present.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    read_declared(spark, path, schema)
    if _is_local_file(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
