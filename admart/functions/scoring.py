"""Scores of user actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admart.codes import ACTION_WEIGHTS


def action_score(action: Column | str, weights: dict[str, int] = ACTION_WEIGHTS) -> Column:
    """Score of an action code compared exactly; any other code, NULL included, gives NULL."""
    c = F.col(action) if isinstance(action, str) else action
    expr = None
    for code, w in weights.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(int(w))) if expr is None else expr.when(cond, F.lit(int(w)))
    return expr.cast("int")
