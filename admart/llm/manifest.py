"""A hash tree over the rows of a table, one branch for each group, with a proof for every row.

Rows are leaves in the order of their key. Every run of ``width`` neighbouring
nodes has one parent, the hash of their hashes, until one node is left: the
group's root. The roots of all groups, in order, form the table's root in the
same way. A row's proof holds the hashes beside its path, so one row can be
checked without the others.

Levels are built with window functions. At level l the nodes stand
``width ** l`` rows apart, so lags and leads by multiples of that distance give
each node its siblings, and the first child of a run hashes its parent. Windows
never hold more than ``width ** levels`` rows: their roots are the leaves of
the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.operators.common import code_list
from admart.sources.tables import ensure_checkpoint_dir

PROOF = "array<struct<before:string,after:string>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 over the columns' texts, each with its length in bytes before it and ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and its proof lead to."""
    step = lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256)
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, step)


def siblings(proof: Column | str = "proof") -> Column:
    """All hashes of a proof as one text, from the leaf's level up."""
    return F.concat_ws("", F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])))


def _numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with their place in their group from 0 (``_at``) and the group's size (``_of``), checkpointed.

    Rows are sorted across all partitions; one offset for each partition and
    each group turns their place in a partition into that in the group, so no
    task holds a whole group.
    """
    rows = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order).checkpoint()
    own = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = rows.withColumns({"_part": F.spark_partition_id(), "_at": own})
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))  # one row for each partition
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    rows = rows.join(F.broadcast(parts.select("_part", before.alias("_before"))), "_part").withColumn("_at", F.col("_at") + F.col("_before"))
    groups = rows.groupBy(group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_of"))
    return rows.join(code_list(groups), group).withColumn("_at", F.col("_at") - F.col("_first")).drop("_part", "_before", "_first")


def _with_proofs(nodes: DataFrame, group: str, width: int, levels: int) -> DataFrame:
    """``nodes`` (with ``_at``, ``_of`` and ``_node``) with their group's ``_root`` and their ``_proof``."""
    size = width**levels
    block, at = F.floor(F.col("_at") / size).cast("long"), F.col("_at") % size
    rows = nodes.withColumns({"_block": block, "_in": at, "_top": F.col("_node")})
    window = Window.partitionBy(group, "_block").orderBy("_in")
    beside = []
    for level in range(levels):
        step = width**level
        slot, is_node = F.floor(F.col("_in") / step) % width, F.col("_in") % step == 0
        real = is_node & (F.col("_of") > step)  # above it the group has but one node left
        around = {}
        for d in range(1, width):
            around[f"_lag{d}"] = F.when(real & (slot >= d), F.lag("_top", d * step).over(window))
            around[f"_lead{d}"] = F.when(real & (slot + d < width), F.lead("_top", d * step).over(window))
        rows = rows.withColumns(around)
        text = lambda names: F.concat(*[F.coalesce(n, F.lit("")) for n in names])
        before, after = text([f"_lag{d}" for d in range(width - 1, 0, -1)]), text([f"_lead{d}" for d in range(1, width)])
        parent = F.when(real, F.when(slot == 0, F.sha2(F.concat("_top", after), 256))).when(is_node & (slot == 0), F.col("_top"))
        rows = rows.withColumns({f"_beside{level}": F.when(real, F.struct(before.alias("before"), after.alias("after"))), "_top": parent})
        rows = rows.drop(*around)
        beside.append(f"_beside{level}")
    tops = rows.where("_in = 0").select(group, F.col("_block").alias("_at"), F.ceil(F.col("_of") / size).alias("_of"), F.col("_top").alias("_node")).checkpoint()
    if tops.where("_of > 1").isEmpty():
        above = tops.select(group, F.col("_at").alias("_block"), F.col("_node").alias("_root"), F.array().cast(PROOF).alias("_above"))
    else:
        above = _with_proofs(tops, group, width, levels).select(group, F.col("_at").alias("_block"), "_root", F.col("_proof").alias("_above"))
    # The node above a row stands at the nearest row before it that has one.
    nearest = {c: F.last(c, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0)) for c in beside}
    proof = F.concat(F.filter(F.array(*beside), lambda b: b.isNotNull()), F.col("_above"))
    rows = rows.withColumns(nearest).join(above, [group, "_block"]).withColumn("_proof", proof)
    return rows.select(*nodes.columns, "_root", "_proof")


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", key: str = "doc_id", width: int = 2, levels: int = 8) -> DataFrame:
    """All rows and columns with ``subroot``, ``root`` and ``proof`` of the hash tree over column ``leaf``.

    Groups are ordered by name, null first, and rows by key, null first; equal
    keys follow the order of their hashes. A node without siblings is hashed
    alone unless it is the only one of its level. ``levels`` are built in one
    pass over the rows. Columns that have the new columns' names are replaced.
    An empty table gives no rows.
    """
    if width < 2:
        raise ValueError(f"width must be at least 2, got {width}")
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    given = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), name.alias("_group"), F.col(key).alias("_key"), F.col(leaf).alias("_node"))
    leaves = _with_proofs(_numbered(given, "_group", [F.col("_key").asc_nulls_first(), F.col("_node")]).drop("_key"), "_group", width, levels)
    leaves = leaves.withColumnsRenamed({"_root": "_subroot", "_proof": "_below"}).drop("_node", "_of").checkpoint()
    subroots = leaves.where("_at = 0").select(F.col("_group").alias("_name"), F.lit("").alias("_group"), F.col("_subroot").alias("_node"))
    top = _with_proofs(_numbered(subroots, "_group", [F.col("_name")]), "_group", width, levels).select(F.col("_name").alias("_group"), "_root", "_proof").checkpoint()
    return leaves.join(code_list(top), "_group").select(
        "_row.*", F.col("_subroot").alias("subroot"), F.col("_root").alias("root"), F.concat("_below", "_proof").alias("proof")
    )
