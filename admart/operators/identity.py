"""Devices that belong together through shared ID numbers.

Devices and ID numbers form a bipartite graph with an edge for every pair
seen on one row. Each ID ties its devices to the smallest of them, which
leaves a graph of devices alone; its connected components are the answer.

A junk ID such as 'unknown' can be shared by a large part of all devices,
and a large component makes its label a hot key. Minima and counts combine
before the shuffle, and joins on such keys go through ``skewed_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions.payload import payload_field
from admart.operators.common import skewed_join
from admart.operators.graph import connected_components
from admart.sources.tables import ensure_checkpoint_dir


def device_id_edges(sessions: DataFrame) -> DataFrame:
    """Distinct (device_num, idcard) pairs of rows where both are present."""
    rows = sessions.where(F.col("device_num").isNotNull()).select(
        "device_num", payload_field("exts", "idcard").alias("idcard")
    )
    return rows.where(F.col("idcard").isNotNull()).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(device_num, component_id)``: the smallest device of each device's component."""
    first = edges.groupBy("idcard").agg(F.min("device_num").alias("first"))
    pairs = skewed_join(edges, first, "idcard")
    return connected_components(pairs, "device_num", "first").select(
        F.col("node").alias("device_num"), F.col("component").alias("component_id")
    )


def device_identity_components(sessions: DataFrame) -> DataFrame:
    """Per device: its component, the component's device count and distinct ID count.

    Every ID belongs to one component, that of its smallest device, so IDs are
    counted once each and only the two small tables of counts are joined to
    the devices.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    edges = device_id_edges(sessions).checkpoint()
    labels = component_labels(edges).checkpoint()
    first = edges.groupBy("idcard").agg(F.min("device_num").alias("device_num"))
    ids = (
        skewed_join(first, labels, "device_num")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("component_ids"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_devices")).join(ids, "component_id")
    return skewed_join(labels, sizes, "component_id").select(
        "device_num", "component_id", "component_devices", "component_ids"
    )
