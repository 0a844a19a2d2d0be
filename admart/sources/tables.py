"""Readers for the raw input tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reads check the stored schema first, then bind the declared schema, so a
missing column fails loudly: a declared read would otherwise fill it with
NULLs, and a column expression naming a missing column ``user`` would silently turn
into ``current_user()``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admart import schemas


class MissingColumnError(ValueError):
    """The stored data lacks a column the job declares."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: list[str] | None = None,
) -> DataFrame:
    """Read Parquet at ``path`` bound to ``schema``.

    ``required`` lists columns that must exist in the files (default: all
    declared columns). The check reads the footer of one file;
    ``check_every_file`` looks at all of them.
    """
    df = spark.read.schema(schema).parquet(path)
    try:
        stored = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return df  # a folder without files
    missing = [c for c in required or schema.names if c not in stored]
    if missing:
        raise MissingColumnError(f"{path} lacks declared column(s): {', '.join(missing)}")
    return df


def check_every_file(spark: SparkSession, path: str, required: list[str]) -> None:
    """Raise ``MissingColumnError`` if any Parquet file at ``path`` lacks a required column.

    Executors read the footers, and only a few names of bad files come back.
    """

    def lacking(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            missing = []
            for file in part["path"]:
                scheme, _, rest = file.partition(":")
                address = f"{scheme.replace('s3a', 's3')}:{'' if rest.startswith('//') else '//'}{quote(rest, safe='/:@')}"
                store, name = FileSystem.from_uri(address)
                folders = {folder.split("=")[0] for folder in file.split("/") if "=" in folder}
                missing.append(", ".join(c for c in required if c not in folders.union(read_schema(name, filesystem=store).names)))
            yield part.assign(missing=missing).query("missing != ''")

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    bad = files.select("path").mapInPandas(lacking, "path string, missing string").take(5)
    if bad:
        raise MissingColumnError("; ".join(f"{file} lacks declared column(s): {missing}" for file, missing in bad))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the raw tables of ``schemas.BY_NAME`` under ``root``."""
    return read_declared(spark, table_path(root, name), schemas.BY_NAME[name])


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "release_sessions")


def actions(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "user_actions")


def job_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "job_requests")


def release_stages(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "release_stages")


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "age_bands")


def action_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "action_weights")


def warehouse_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables a job run writes.

    It lies under the cluster's shared ``spark.checkpoint.dir``, so every
    executor sees it and it survives the loss of any one of them. A local
    session without that setting gets a private temporary folder; a cluster
    session without it is an error, since a machine-local folder would not be
    shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="admart-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/admart/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, created as in ``warehouse_dir`` when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir()
    warehouse_dir(spark, "checkpoints")
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of a query as soon as the query ends.

    Otherwise they stay until Spark's driver happens to collect its garbage,
    so a job of many steps fills the disks with what it no longer needs. Only
    for queries that run once: a second run of the same DataFrame has to
    shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
