"""Gaps in raw session rows filled from the other rows of the same session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.operators.sessions import RAW_COLUMNS

FILLED = ["device_num", "device_type", "sources", "channels"]


def _present(column: str) -> F.Column:
    """The value, or NULL for the empty string."""
    return F.when(F.col(column) != "", F.col(column))


def repair_session_rows(sessions: DataFrame) -> DataFrame:
    """Every raw row, missing values replaced by the one that the whole session agrees on.

    NULL and the empty string are missing. Where a session has no value of a
    column, or several, the gap stays as it is. Repairing again changes nothing.
    Only rows with gaps are joined with their session, so the payload of all
    others is not shuffled.
    """
    gaps = reduce(lambda a, b: a | b, [_present(c).isNull() for c in FILLED])
    ranges = [f(_present(c)).alias(f"{name}_{c}") for c in FILLED for name, f in (("least", F.min), ("most", F.max))]
    agreed = sessions.groupBy("release_session").agg(F.max(gaps).alias("gaps"), *ranges).where("gaps")
    agreed = agreed.select("release_session", *[F.when(F.col(f"least_{c}") == F.col(f"most_{c}"), F.col(f"least_{c}")).alias(f"agreed_{c}") for c in FILLED])
    filled = {c: F.coalesce(_present(c), F.col(f"agreed_{c}"), F.col(c)) for c in FILLED}
    repaired = sessions.where(gaps).join(agreed, "release_session").withColumns(filled)
    return sessions.where(~gaps).select(*RAW_COLUMNS).union(repaired.select(*RAW_COLUMNS))
