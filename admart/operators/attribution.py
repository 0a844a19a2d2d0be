"""What clicks led to: credit for registrations, and how clearly a creative is clicked more often than others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.codes import CLICK_STAGE, IMPRESSION_STAGE, REGISTRATION_STAGE
from admart.functions.payload import payload_field
from admart.operators.common import code_list, null_safe_join
from admart.sources.tables import ensure_checkpoint_dir

_MICROS_PER_HOUR = 3_600_000_000


def _timeline(sessions: DataFrame) -> DataFrame:
    """One row per device and moment: the distinct clicks then (``clicks``, ``k``) and the registrations (``g``)."""
    status = F.col("release_status")
    rows = sessions.where(status.isin(CLICK_STAGE, REGISTRATION_STAGE) & F.col("device_num").isNotNull() & F.col("ct").isNotNull())
    click = F.when(status == CLICK_STAGE, F.struct("sources", "channels"))
    events = rows.select("device_num", "ct", click.alias("click"), F.when(click.isNull(), F.col("release_session")).alias("registered")).distinct()
    moments = events.groupBy("device_num", "ct").agg(F.collect_list("click").alias("clicks"), F.count("registered").alias("g"))
    return moments.withColumns({"k": F.size("clicks"), "hour": F.floor(F.unix_micros("ct") / _MICROS_PER_HOUR)})


def registration_attribution(sessions: DataFrame) -> DataFrame:
    """Registrations credited to the sources and channels of the device's clicks up to then.

    Each registration with clicks gives one credit to its first click, one to
    its last and one in equal parts to all. Clicks are never paired with
    registrations: both stand on one timeline per device, and running counts
    tell how many clicks a registration has and what each click receives. A
    device's history is cut by hour, so one with a large part of all rows is
    spread over many tasks; only its hourly totals are summed in one.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    device, hour = "device_num", "hour"
    moments = _timeline(sessions).checkpoint()
    earlier = Window.partitionBy(device).orderBy(hour).rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(device, hour).agg(F.sum("k").alias("k")).select(device, hour, F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("k").over(Window.partitionBy(device, hour).orderBy("ct"))
    counted = moments.join(hours, [device, hour]).withColumn("n", F.col("before") + so_far).where("n > 0").drop("before").checkpoint()
    later = Window.partitionBy(device).orderBy(F.desc(hour)).rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy(device, hour).agg(F.sum("g").alias("g"), F.sum(F.col("g") / F.col("n")).alias("part"))
    after = totals.select(device, hour, *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_after") for c in ("g", "part")])
    onward = Window.partitionBy(device, hour).orderBy(F.desc("ct"))
    credited = counted.join(after, [device, hour]).select(
        "clicks",
        F.when(F.col("n") == F.col("k"), (F.col("g_after") + F.sum("g").over(onward)) / F.col("k")).otherwise(0.0).alias("first"),
        F.lit(0.0).alias("last"),
        (F.col("part_after") + F.sum(F.col("g") / F.col("n")).over(onward)).alias("even"),
        F.lit(1).alias("counts"),
    )
    # Registrations with equally many clicks so far have the same last click.
    latest = counted.groupBy(device, "n").agg(F.max_by("clicks", "k").alias("clicks"), (F.sum("g") / F.max("k")).alias("last"))
    latest = latest.select("clicks", F.lit(0.0).alias("first"), "last", F.lit(0.0).alias("even"), F.lit(0).alias("counts"))
    shares = credited.union(latest).select(F.explode("clicks").alias("click"), "first", "last", "even", "counts")
    return shares.groupBy("click.sources", "click.channels").agg(
        F.sum("counts").cast("long").alias("clicks"), *[F.sum(c).alias(f"{c}_credit") for c in ("first", "last", "even")]
    )


def creative_click_lift(sessions: DataFrame) -> DataFrame:
    """Each creative's click-through rate against that of the source's other creatives.

    ``z_score`` is that of a test for two proportions. It is NULL, as is
    ``other_ctr``, where the source has no other creative, and NULL where all
    or none of the impressions were clicked.
    """
    status = F.col("release_status")
    rows = sessions.where(status.isin(IMPRESSION_STAGE, CLICK_STAGE)).select("release_session", "sources", "release_status", F.when(status == IMPRESSION_STAGE, payload_field("exts", "matter_id")).alias("matter_id"))
    shown = F.when(F.col("matter_id").isNotNull(), F.struct("sources", "matter_id"))
    per = rows.groupBy("release_session").agg(F.collect_set(shown).alias("shown"), F.max((status == CLICK_STAGE).cast("int")).alias("clicked"))
    per = per.select(F.explode("shown").alias("shown"), "clicked")
    counts = per.groupBy("shown.sources", "shown.matter_id").agg(F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("k"))
    totals = counts.groupBy("sources").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    both = null_safe_join(counts, code_list(totals), ["sources"]).withColumns({"others": F.col("all_n") - F.col("n"), "p": F.col("all_k") / F.col("all_n")})
    ctr, other = F.col("k") / F.col("n"), F.when(F.col("others") > 0, (F.col("all_k") - F.col("k")) / F.when(F.col("others") > 0, F.col("others")))
    spread = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("n") + 1 / F.when(F.col("others") > 0, F.col("others"))))
    return both.select(
        "sources",
        "matter_id",
        F.col("n").alias("impressions"),
        F.col("k").cast("long").alias("clicks"),
        ctr.alias("ctr"),
        other.alias("other_ctr"),
        F.when((F.col("p") > 0) & (F.col("p") < 1), (ctr - other) / F.when(spread > 0, spread)).alias("z_score"),
    )
