"""Exactly-once maintenance of aggregate tables from a stream.

The output is partitioned by a key (a day or an event day). A micro-batch

1. computes its partial aggregate at a mergeable grain, such as one row per
   (group, device) with an event count, so distinct counts stay exact;
2. writes these rows as version ``batch_id`` of each key that it touches;
3. recomputes the output of these keys from all their versions and replaces it.

What a batch writes follows its own size. Once a key has MERGE_AFTER versions,
the next batch that touches it writes one merged version in their place, which
later batches start from.

A batch that is replayed after a failure or restart reads the same earlier
versions and writes the same version again, so nothing is counted twice. Keys
that a batch does not touch are left alone, so late rows correct old partitions
without rewriting the table. Versions from before a merged one are no longer
read; removing them is left to the storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.sources.sinks import read_if_written

BATCH = "batch_id"
VERSION = "version"
#: Whether a version holds everything up to it, or one batch's rows only.
MERGED = "merged"
#: Versions of a key read side by side before they are merged into one.
MERGE_AFTER = 16


class PartialAggregateLog:
    """``foreachBatch`` handler that maintains ``out_path`` through versioned state at ``state_path``.

    ``partial`` maps a micro-batch to grain rows holding ``key``; ``combine``
    re-aggregates a union of grain rows to the same grain; ``finish`` maps
    the grain rows of some keys to output rows holding ``key``.
    """

    def __init__(
        self,
        state_path: str,
        out_path: str,
        key: str,
        partial: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame],
        grain_schema: T.StructType,
    ):
        self.state_path = state_path
        self.out_path = out_path
        self.key = key
        self.partial = partial
        self.combine = combine
        self.finish = finish
        self.grain_columns = grain_schema.names
        self.state_schema = T.StructType([*grain_schema.fields, T.StructField(VERSION, T.LongType()), T.StructField(MERGED, T.BooleanType())])

    def _key_in(self, keys: list[str]) -> Column:
        """Rows of some keys; a partition cannot tell NULL from empty text."""
        return F.coalesce(self.key, F.lit("")).isin(keys)

    def _state(self, spark: SparkSession, starts: dict[str, int], last: int) -> DataFrame:
        """Grain rows of each key from its version in ``starts`` to version ``last``."""
        state = read_if_written(spark, self.state_path, self.state_schema)
        wanted = F.lit(False)
        for start in set(starts.values()):
            wanted |= self._key_in([k for k, v in starts.items() if v == start]) & (F.col(VERSION) >= start)
        return state.where(wanted & (F.col(VERSION) <= last)).select(*self.grain_columns)

    def _write(self, rows: DataFrame, path: str, *by: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.key, *by).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, now = batch.sparkSession, int(batch_id)
        part = self.partial(batch).select(*self.grain_columns).persist()
        try:
            # Bounded by the partitions that one batch touches (days or hours), not by rows.
            touched = [r[0] or "" for r in part.select(self.key).distinct().collect()]
            if not touched:
                return
            earlier = read_if_written(spark, self.state_path, self.state_schema).where(self._key_in(touched) & (F.col(VERSION) < now))
            versions: dict[str, list[int]] = {k: [] for k in touched}
            for k, version, merged in sorted(((r[0] or "", r[1], r[2]) for r in earlier.select(self.key, VERSION, MERGED).distinct().collect())):
                versions[k] = [version] if merged else [*versions[k], version]
            due = {k: v[0] for k, v in versions.items() if len(v) >= MERGE_AFTER}
            rows = part.where(~self._key_in(list(due))).withColumn(MERGED, F.lit(False))
            if due:
                whole = self._state(spark, due, now - 1).unionByName(part.where(self._key_in(list(due))))
                rows = rows.unionByName(self.combine(whole).select(*self.grain_columns).withColumn(MERGED, F.lit(True)))
            self._write(rows.withColumn(VERSION, F.lit(now)), self.state_path, VERSION, MERGED)
        finally:
            part.unpersist()
        starts = {k: now if k in due or not v else v[0] for k, v in versions.items()}
        self._write(self.finish(self.combine(self._state(spark, starts, now))), self.out_path)
