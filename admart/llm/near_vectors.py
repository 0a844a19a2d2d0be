"""Near-duplicate vectors through an index of reference points.

A vector is described by the reference points nearest to it, in order. Inverted
lists hold the vectors under each of their first few points. Vectors are
compared if they meet in a list and enough of their points agree; the cosine in
double precision then decides. A long list is compared block by block, and only
counts and groups leave a block, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.operators.common import skewed_join
from admart.operators.graph import connected_components
from admart.sources.tables import ensure_checkpoint_dir

#: Reference points drawn for vectors of each length, the points that describe a vector, the lists it is put in, and the points that partners share.
POINTS, DESCRIBED, LISTS, SHARED = 64, 8, 4, 3
#: Vectors of a list compared with each other at once.
BLOCK = 2048


def _points(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Up to POINTS vectors of each length, drawn by hash, scaled to length 1 and not near each other."""
    h = F.xxhash64("vector")
    share = vectors.groupBy("size").agg((F.lit(8.0 * POINTS) / F.count(F.lit(1))).alias("share"))
    drawn = vectors.join(F.broadcast(share), "size").where(F.pmod(h, F.lit(1_000_000)) < F.col("share") * 1_000_000)
    points: dict[int, list[np.ndarray]] = {}
    for size, vector in drawn.orderBy(h).select("size", "vector").collect():
        own, v = points.setdefault(size, []), np.array(vector, float)
        v /= np.linalg.norm(v)
        if len(own) < POINTS and (not own or np.max(own @ v) < 0.9):
            own.append(v)
    return {size: np.array(own) for size, own in points.items()}


def _lists(vectors: DataFrame, points: dict[int, np.ndarray]) -> DataFrame:
    """``(list, twin, near)``: every vector under its first LISTS points, with all that describe it."""
    shared = vectors.sparkSession.sparkContext.broadcast(points)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for size, vector in zip(batch.column("size").to_pylist(), batch.column("vector")):
                own = shared.value.get(size, np.zeros((0, size)))
                near.append(np.argsort(-(own @ vector.values.to_numpy(zero_copy_only=False)), kind="stable")[:DESCRIBED].tolist() or [0])
            yield pa.RecordBatch.from_arrays([batch.column("twin"), pa.array(near, pa.list_(pa.int32()))], ["twin", "near"])

    return vectors.select("twin", "size", "vector").mapInArrow(run, "twin bigint, near array<int>")


def _groups_within(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it is connected with."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(linked)).min(1, initial=len(linked)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links between the vectors of one or two blocks: how many each has, and the group that they give it."""
    table = table.sort_by("twin")
    twin, times, side = (table[c].to_numpy() for c in ("twin", "times", "side"))
    x = np.array(table["vector"].to_pylist(), float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = np.full((len(x), POINTS), False)
    first = np.full((len(x), POINTS), False)
    for i, own in enumerate(table["near"].to_pylist()):
        near[i, own], first[i, own[:LISTS]] = True, True
    here = table["point"][0].as_py()
    one, other = table["one"][0].as_py(), table["other"][0].as_py()
    earlier = first[:, :here].astype(np.float32)
    needed = min(SHARED, int(near.sum(1).min()))
    linked = (x @ x.T >= least) & (near.astype(np.float32) @ near.T.astype(np.float32) >= needed) & (earlier @ earlier.T == 0)
    np.fill_diagonal(linked, False)
    if one != other:
        linked &= side[:, None] != side
    count = linked @ times
    some = count > 0
    return pa.table({"twin": twin[some], "links": count[some].astype(np.int64), "head": twin[_groups_within(linked)][some]})


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors of equal label and length link if the index brings them together
    and their cosine is ``least`` or more. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest key that links lead to,
    and ``kept`` marks the row with that key. Rows whose label or vector is
    null, and vectors that are zero or hold null, infinite or undefined
    numbers, link with nothing. Equal vectors are compared once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("twin", F.when(sound & F.col("label").isNotNull(), F.xxhash64("label", "vector"))).checkpoint()
    alone = rows.where("twin IS NULL").select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("component"))
    rows = rows.where("twin IS NOT NULL")
    distinct = rows.groupBy("twin").agg(F.first("vector").alias("vector"), F.first("label").alias("label"), F.count(F.lit(1)).alias("times"))
    distinct = distinct.withColumn("size", F.size("vector")).checkpoint()
    near = _lists(distinct, _points(distinct)).checkpoint()
    listed = near.join(distinct, "twin").select("*", F.explode(F.slice("near", 1, LISTS)).alias("point"))
    listed = listed.withColumn("list", F.xxhash64("label", "size", "point"))
    blocks = listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    listed = skewed_join(listed, blocks, "list").withColumn("side", F.pmod("twin", "blocks").cast("int"))
    met = listed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"one": F.least("side", "with"), "other": F.greatest("side", "with")})
    met = met.select("list", "one", "other", "point", "side", "twin", "times", "near", "vector")
    found = met.groupBy("list", "one", "other").applyInArrow(lambda t: _compare(t, least), "twin bigint, links bigint, head bigint").checkpoint()
    links = found.groupBy("twin").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "twin", "head").select(F.col("node").alias("twin"), F.col("component").alias("head"))
    known = distinct.select("twin", "times").join(links, "twin", "left").join(groups, "twin", "left")
    known = known.select("twin", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("links"), F.coalesce("head", "twin").alias("head"))
    members = skewed_join(rows.select("key", "twin"), known, "twin").checkpoint()
    least_key = members.groupBy("head").agg(F.min("key").alias("component"))
    members = skewed_join(members, least_key, "head").select("key", "links", "component").union(alone)
    return members.select(
        F.col("key").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.col("key").eqNullSafe(F.col("component")).alias("kept")
    )
