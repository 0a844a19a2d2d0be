"""Groups of texts whose sets of word shingles are alike, found without comparing all pairs.

Two sets with a Jaccard similarity of at least 0.8 share most of their
shingles. If every set is read in one common order, they must already share
some in a prefix, and one more for every place by which both prefixes are
longer. Frequent shingles come last in that order. Each text lengthens its
prefix by how many candidates its shingles are likely to bring, and only sets
that share enough of their prefix with others go on.

Of these, the shingles that no other of them holds are then left out. What
remains bounds what two sets can share, so texts with much of their own never
meet, however many have a passage in common with them.

Large groups are first tied together by comparing each text with a few leaders.
What remains is every candidate pair that no link joins yet: first the closest
few of each text, then all pairs whose groups still differ, so no link between
groups is missed. Short sketches first rule out most pairs, so few sets are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.llm.text import grams, key_filter, may_contain, mixed, slices, words_of
from admart.operators.graph import connected_components
from admart.sources.tables import ensure_checkpoint_dir, short_lived_shuffles

SHINGLE = 5
#: Two sets are linked if 100 shared shingles are at least this much per shingle of their union.
PERCENT = 80
#: Shingles that make up more than this share of all count as frequent, so there are at most a million.
FREQUENT_SHARE = 2.0**-20
#: Whether a pair can still share enough in all after the last shingle where it met.
ENOUGH = f"{100 + PERCENT} * (same + left - 1) >= {PERCENT} * sizes"
#: Leaders that each set is compared with at first.
LEADERS = 4
#: Leaders of leaders followed before all remaining pairs are compared.
STEPS_UP = 3


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct shingles of each text; a text of fewer than five words has one shingle."""
    words = words_of(column)
    for a, b in zip(words.bounds, words.bounds[1:]):
        n = min(SHINGLE, b - a)
        yield np.unique(grams(words.hashes[a:b], n) ^ np.uint64(n)) if n else words.hashes[:0]


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit number for a set."""
    return int(mixed(mixed(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _sketch(numbers: np.ndarray) -> bytes:
    """How many of a set's numbers fall into each of some bins, about one to two a bin."""
    bits = max(3, len(numbers).bit_length() - 1)
    return np.minimum(np.bincount((mixed(numbers) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _overview(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Two kinds of rows: each document with its set and size, and shingles often met, with how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in slices([batch], 1) for s in _shingle_sets(part.column(1))]
            seen, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            often = times > max(1, times.sum() * FREQUENT_SHARE)
            n, m = len(sets), int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([True] * n + [False] * m),
                    pa.concat_arrays([batch.column(0), pa.nulls(m, batch.column(0).type)]),
                    pa.array([*map(_set_id, sets), *seen[often].view(np.int64).tolist()], pa.int64()),
                    pa.array([*map(len, sets), *times[often].tolist()], pa.int64()),
                ],
                ["is_doc", "key", "id", "n"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"is_doc boolean, key {kind}, id bigint, n bigint")


class _Order:
    """The common order of shingles: those not frequent by their hash, then the frequent ones by their count."""

    def __init__(self, frequent: pa.Table, total: int):
        count = frequent["n"].to_numpy()
        shingles = frequent["id"].to_numpy().view(np.uint64)
        rank = np.argsort(np.lexsort((shingles, count)))
        at = np.argsort(shingles)
        self.shingles, self.rank, self.usual = shingles[at], rank[at].astype(np.uint64), max(1.0, total * FREQUENT_SHARE)
        self.count = np.sort(count)

    def numbers(self, shingles: np.ndarray) -> np.ndarray:
        """The set's shingles as ordered numbers; frequent ones have the highest bit."""
        numbers = shingles >> np.uint64(1)
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            numbers = np.where(self.shingles[at] == shingles, self.rank[at] | np.uint64(1 << 63), numbers)
        return np.sort(numbers)

    def prefix(self, numbers: np.ndarray) -> np.ndarray:
        """The set's first shingles, so many that it shares more than a twenty-fifth of its size among them with any like set."""
        n = len(numbers)
        length = n - -(-n * PERCENT // 100) + 1
        often = numbers[:length]
        often = often[often >> np.uint64(63) == 1] & np.uint64((1 << 63) - 1)
        cost = (length - len(often) + self.count[often.astype(np.int64)].sum() / self.usual) / length
        more = int(n * (0.05 + 0.05 * min(2.0, np.log10(max(1.0, cost)))))
        return numbers[: length + more]


def _shingle_rows(docs: DataFrame, text: str, order, wanted=None) -> DataFrame:
    """``(shingle, id, n)`` for the prefix of each set, or for all shingles of the sets in the key filter ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            found, ids, sizes, met = [np.zeros(0, np.uint64)], [], [], set()
            for s in _shingle_sets(batch.column(0)):
                if len(s) and (own := _set_id(s)) not in met:
                    met.add(own)
                    if wanted is None:
                        found.append(order.value.prefix(order.value.numbers(s)))
                    elif may_contain(wanted.value, np.array([own]).view(np.uint64))[0]:
                        found.append(order.value.numbers(s))
                    else:
                        continue
                    ids.append(own)
                    sizes.append(len(s))
            times = [len(x) for x in found[1:]]
            columns = [np.concatenate(found).view(np.int64), np.repeat(np.array(ids, np.int64), times), np.repeat(np.array(sizes, np.int32), times)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "id", "n"])

    return docs.select(text).mapInArrow(run, "shingle bigint, id bigint, n int")


def _held_by_several(rows: DataFrame) -> DataFrame:
    """Those of the rows ``(shingle, id, n)`` whose shingle another set holds too, each once.

    Frequent shingles always count as such and are spread over all tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, met = None, False
        for batch in batches:
            if not len(batch):
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            shingle, own = (batch.column(c).to_numpy() for c in (0, 1))
            same = shingle[1:] == shingle[:-1]
            first = np.append(True, ~same | (own[1:] != own[:-1]))
            batch, same = batch.filter(pa.array(first)), same[first[1:]]
            keep = np.append(met, same) | np.append(same, False) | (shingle[first] < 0)
            last, met = batch.slice(len(batch) - 1), bool(keep[-1])
            yield batch.slice(0, len(batch) - 1).filter(pa.array(keep[:-1]))
        if met:
            yield last

    spread = F.when(F.col("shingle") < 0, F.col("id"))
    return rows.repartition("shingle", spread).sortWithinPartitions("shingle", "id").mapInArrow(run, rows.schema)


def _candidates(docs: DataFrame, text: str, order) -> DataFrame:
    """Sets that may have a partner, with those of their shingles that others of them hold too.

    Prefixes alone are exchanged for all sets. Which sets share enough of them
    fits into a key filter, as there are far fewer sets than shingles.
    """
    enough = f"same > (n * {PERCENT} div 100) div 20"
    likely = _held_by_several(_shingle_rows(docs, text, order)).groupBy("id", "n").agg(F.count(F.lit(1)).alias("same")).where(enough)
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(likely, "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.sort(x.values.to_numpy().view(np.uint64)) for x in batch.column(2)]
            columns = [pa.array(map(_sketch, sets), pa.binary()), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "n", "sketch", "shingles"])

    held = _held_by_several(_shingle_rows(docs, text, order, wanted)).groupBy("id", "n").agg(F.collect_list("shingle").alias("shingles"))
    return held.where(f"100 * size(shingles) >= {PERCENT} * n").mapInArrow(run, "id bigint, n int, sketch binary, shingles array<bigint>")


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose sketches allow that their sets are alike.

    In every bin two sets share at most the smaller of their counts, so no
    pair of like sets is lost, and only sketches travel, not sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            sizes = batch.column(2).to_numpy()
            for i, both in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1)))):
                x, y = sorted((np.frombuffer(z, np.uint8) for z in both), key=len)
                if len(y) > len(x):
                    y = y.reshape(len(x), -1).sum(1)
                same = int(np.minimum(x, y).sum())
                keep[i] = 100 * same >= (sizes[i] - same) * PERCENT
            yield pa.RecordBatch.from_arrays(batch.columns[3:], batch.schema.names[3:]).filter(pa.array(keep))

    own = sets.select(F.col("id").alias("a"), F.col("sketch").alias("x"), F.col("n").alias("n_a"))
    other = sets.select(F.col("id").alias("b"), F.col("sketch").alias("y"), F.col("n").alias("n_b"))
    both = pairs.join(own, "a").join(other, "b").select("x", "y", (F.col("n_a") + F.col("n_b")).cast("long").alias("sizes"), *pairs.columns)
    return both.mapInArrow(run, pairs.schema)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose sets are alike; sets outside all pairs are not shuffled."""
    wanted = pairs.sparkSession.sparkContext.broadcast(key_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(wanted.value, batch.column(0).to_numpy().view(np.uint64))))

    sets = sets.select("id", "n", "shingles").mapInArrow(run, "id bigint, n int, shingles array<bigint>")
    own = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("y"))
    both = pairs.join(own, "a").join(other, "b").withColumn("same", F.size(F.array_intersect("x", "y")))
    return both.where(F.col("same") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("same")) * PERCENT).select(*pairs.columns)


def _groups(links: DataFrame) -> DataFrame:
    """``(id, grp)`` for every set linked with a leader: the last leader on the way up, or one close to it.

    A leader may have a leader of its own. Stopping early only splits a group,
    and the comparison of what remains joins its parts again.
    """
    found = links.groupBy(F.col("a").alias("id")).agg(F.min_by("b", F.xxhash64("b")).alias("grp")).checkpoint()
    above = found.select(F.col("id").alias("grp"), F.col("grp").alias("b"))
    for _ in range(STEPS_UP):
        found = found.join(above, "grp", "left").select("id", F.coalesce("b", "grp").alias("grp"))
    return found.checkpoint()


def _postings(sets: DataFrame) -> DataFrame:
    """A row for each shingle that may be the first one that a set shares with a like one.

    ``odd`` counts the set's shingles that no other holds, ``before`` its
    others before this one and ``rest`` those from it on.
    """
    own = [c for c in sets.columns if c not in ("sketch", "shingles")]
    size = F.size("shingles")
    first = F.slice("shingles", F.lit(1), size - F.ceil(F.col("n") * PERCENT / 100).cast("int") + 1)
    rows = sets.select(*own, (F.col("n") - size).alias("odd"), size.alias("size"), F.posexplode(first).alias("before", "shingle"))
    return rows.withColumn("rest", F.col("size") - F.col("before")).drop("size")


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """Each set with the LEADERS leaders that it meets at most prefix shingles.

    A shingle's leader is, among its sets of similar size, the one with the
    fewest shingles of its own (``odd``): copies with different edits are often
    too far from each other but not from what they were copied from. Leaders
    come before their followers in the order of ``odd`` and a hash, so they
    never form a circle. Only a link found here spares comparisons later, so no
    link is lost by the choice.
    """
    postings = postings.withColumn("slot", F.xxhash64("shingle", F.floor(F.log("n") / np.log(100 / PERCENT))))
    lead = F.min(F.struct("odd", F.xxhash64("id").alias("h"), "id", "n", "before", "rest")).alias("lead")
    leaders = postings.groupBy("slot").agg(lead, F.count(F.lit(1)).alias("sets")).where("sets > 1").select("slot", "lead").checkpoint()
    met = postings.join(leaders, "slot").where("id != lead.id").where(
        f"{100 + PERCENT} * (least(before, lead.before) + least(rest, lead.rest)) >= {PERCENT} * (n + lead.n)"
    )
    shared = met.groupBy("id", F.col("lead.id").alias("b")).agg(F.count(F.lit(1)).alias("same"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("same"), "b"))
    return shared.withColumn("place", place).where(F.col("place") <= LEADERS).select(F.col("id").alias("a"), "b")


def _remaining_pairs(postings: DataFrame) -> DataFrame:
    """All candidate pairs of sets in different groups.

    For each shingle only sets outside its largest group look for partners,
    so the members of a large group do not meet each other. A pair is only
    wanted at the first shingle that both hold, and from there on they share at
    most what either has left, so most others are ruled out as they meet.
    """
    sizes = postings.groupBy("shingle", "grp").agg(F.count(F.lit(1)).alias("sets"))
    main = sizes.groupBy("shingle").agg(F.max_by("grp", F.struct("sets", "grp")).alias("main"), F.count(F.lit(1)).alias("groups"))
    open_ = postings.join(main.where("groups > 1").select("shingle", "main").checkpoint(), "shingle").checkpoint()
    few = open_.where("grp != main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "grp", "rest")])
    met = open_.join(few, "shingle").where("grp != grp_a AND (grp = main OR id_a < id)").where(
        f"{100 + PERCENT} * least(rest, rest_a) >= {PERCENT} * (n + n_a)"
    )
    shared = met.groupBy(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).agg(
        F.count(F.lit(1)).alias("same"),
        F.min(F.least("rest", "rest_a")).alias("left"),
        F.first(F.col("n") + F.col("n_a")).alias("sizes"),
        F.first(F.least("grp", "grp_a")).alias("grp"),
        F.first(F.greatest("grp", "grp_a")).alias("grp_b"),
    )
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("same"), "b"))
    return shared.where(ENOUGH).select("a", "b", "grp", "grp_b", place.alias("place"))


def _renamed(rows: DataFrame, joined: DataFrame, column: str) -> DataFrame:
    """``rows`` with each group in a column replaced by the one that it has become part of."""
    return rows.join(joined.withColumnRenamed("grp", column), column, "left").withColumn(column, F.coalesce("whole", column)).drop("whole")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for each row of ``docs``.

    ``n_shingles`` counts the distinct shingles of five words; words are
    separated by ASCII white space and A-Z equal a-z. ``component_id`` is the
    smallest key that links lead to from the row's text, its own included.
    Texts link if at least 0.8 of the shingles that either has are in both. A
    text of fewer than five words has one shingle, all of it; an empty or null
    text has none and links with nothing, so its component is its own key. Rows
    without a key take part and are given the component of their group.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with short_lived_shuffles(spark):
        overview = _overview(docs, key, text).checkpoint()
        total = overview.where("is_doc").agg(F.sum("n")).first()[0] or 0
        counts = overview.where("NOT is_doc").groupBy("id").agg(F.sum("n").alias("n"))
        order = spark.sparkContext.broadcast(_Order(counts.where(F.col("n") > total * FREQUENT_SHARE).toArrow(), total))
        sets = _candidates(docs, text, order).checkpoint()
        groups = _groups(_linked(_close(_leader_pairs(_postings(sets)), sets).checkpoint(), sets).checkpoint())
        own = F.coalesce("grp", "id").alias("grp")
        grouped = sets.select("id").join(groups, "id", "left").select("id", own)
        pairs = _close(_remaining_pairs(_postings(sets.drop("sketch").join(groups, "id", "left").withColumn("grp", own))), sets).checkpoint()
        for chosen in (f"place <= {LEADERS}", "true"):
            joined = connected_components(_linked(pairs.where(chosen), sets), "grp", "grp_b").withColumnsRenamed({"node": "grp", "component": "whole"}).checkpoint()
            grouped = _renamed(grouped, joined, "grp").checkpoint()
            pairs = _renamed(_renamed(pairs.where(f"NOT ({chosen})"), joined, "grp"), joined, "grp_b").where("grp != grp_b").checkpoint()
        members = overview.where("is_doc AND n > 0").select("key", "id", "n").join(grouped, "id", "left").select("key", "n", F.coalesce("grp", "id").alias("grp")).checkpoint()
        first = members.groupBy("grp").agg(F.min("key").alias("component_id")).checkpoint()
    return (
        members.join(first, "grp")
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")
        .union(overview.where("is_doc AND n = 0").select("key", "n", "key"))
    )
