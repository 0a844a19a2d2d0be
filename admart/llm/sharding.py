"""A uniform shuffle of a table into shards whose sizes differ by one row at most.

How many rows each partition sends to each shard is drawn first, from the
distribution that a uniform shuffle of all rows would give (hypergeometric).
Each partition then permutes its rows and deals them out by these counts, and
each shard permutes what it receives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.llm.text import unused
from admart.sources.tables import warehouse_dir

#: Rows of a shard sorted by one task, on average.
ROWS_AT_ONCE = 100_000


def _taken(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without replacement from ``good`` and ``bad`` ones are good.

    The probabilities follow from each other, starting at the likeliest
    number. What lies beyond 12 standard deviations and 60 adds up to less than
    a double can tell, so the draw is exact for tables of any size.
    """
    low, high, room = max(0, n - bad), min(n, good), good + bad
    if low == high:
        return low
    likeliest = (n + 1) * (good + 1) // (room + 2)
    reach = 60 + int(12 * (n * (good / room) * (bad / room) * ((room - n) / (room - 1))) ** 0.5)
    low, high = max(low, likeliest - reach), min(high, likeliest + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (n - k)) - np.log((k + 1) * (bad - n + k + 1))
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], "right"))


def _drawn(rng: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` rows go to each shard, given the room that is ``left`` in each."""
    out, room = np.zeros(len(left), np.int64), int(left.sum())
    for i, good in enumerate(left.tolist()):
        room -= good
        out[i] = _taken(rng, good, room, n)
        n -= int(out[i])
    return out


def dealing_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (with so many ``rows``) sends to each shard; sums are exact both ways."""
    total = sum(rows)
    left = np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)
    rng, out = np.random.default_rng(seed), []
    for n in rows:
        out.append(_drawn(rng, left, n))
        left = left - out[-1]
    return np.array(out, np.int64).reshape(len(rows), shards)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows of ``df`` with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    The same rows in the same partitions with the same seed give the same
    result. Nulls and repeated rows are dealt like others; an empty table stays
    empty. Columns named shard or slot are replaced, all others kept. The
    permuted partitions are written to the shared folder first, so that a
    repeated task deals the same rows again and counting reads no payload.
    """
    spark, df = df.sparkSession, df.drop("shard", "slot")
    first, part, place, second, cut, layer, own, before, count = unused(
        df, "_first", "_part", "_place", "_second", "_cuts", "_layer", "_own", "_before", "_count"
    )
    mixed = df.withColumn(first, F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])).sortWithinPartitions(first).drop(first)
    place_in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    folder = warehouse_dir(spark, "shards")
    mixed.withColumns({part: F.spark_partition_id(), place: place_in_part}).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sizes = sorted((r[0], r[1]) for r in rows.groupBy(part).count().collect())
    cuts = dealing_matrix([n for _, n in sizes], shards, seed).cumsum(axis=1)
    plan = spark.createDataFrame([(p, c.tolist()) for (p, _), c in zip(sizes, cuts)], f"{part} int, {cut} array<bigint>")
    layers = max(1, -(-sum(n for _, n in sizes) // (shards * ROWS_AT_ONCE)), min(16, spark.sparkContext.defaultParallelism))
    dealt = rows.join(F.broadcast(plan), part).withColumn("shard", F.expr(f"size(filter({cut}, c -> c <= {place}))")).drop(cut)
    dealt = dealt.withColumn(second, F.xxhash64(F.lit(seed), part, place)).withColumn(layer, F.pmod(second, F.lit(layers)))
    in_layer = dealt.groupBy("shard", layer).agg(F.count(F.lit(1)).alias(count))
    earlier = F.sum(count).over(Window.partitionBy("shard").orderBy(layer)) - F.col(count)
    in_order = F.row_number().over(Window.partitionBy("shard", layer).orderBy(second, part, place)) - 1
    placed = dealt.withColumn(own, in_order).join(F.broadcast(in_layer.select("shard", layer, earlier.alias(before))), ["shard", layer])
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], "shard", (F.col(before) + F.col(own)).alias("slot"))
