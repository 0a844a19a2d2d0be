"""User actions: scores, daily totals and the reports built on them.

Users are compared as stored: 'u1', 'u1 ' and 'U1' are three users. Activity
per user is heavily skewed, so every report aggregates per (day, user) first;
map-side partial aggregation then shrinks a hot user to one row per map task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.functions.days import format_day, parse_day, week_start
from admart.functions.scoring import action_score
from admart.operators.common import DAY, code_list, in_days
from admart.operators.ranking import rank_with_ties
from admart.sources.tables import ensure_checkpoint_dir


def scored_actions(actions: DataFrame, begin_day: str | None = None, end_day: str | None = None) -> DataFrame:
    """One row per action with its score; unknown codes keep the row with a NULL score."""
    return in_days(actions, begin_day, end_day).select(
        "user", action_score("action").alias("uscore"), DAY
    )


def user_scores(scored: DataFrame) -> DataFrame:
    """Daily score per user: sum of non-NULL scores, NULL when all are NULL."""
    return scored.groupBy(DAY, "user").agg(F.sum("uscore").cast("long").alias("uscore")).select(
        "user", "uscore", DAY
    )


def action_mix_daily(actions: DataFrame, weights: DataFrame) -> DataFrame:
    """Per day and raw action code: rows, distinct users, weight and whether it scores.

    ``weights`` is the five-row weight list, broadcast after a size check and
    joined after the aggregation, so the join sees one row per (day, code).
    """
    per_user = actions.groupBy(DAY, "action", "user").agg(F.count(F.lit(1)).alias("n"))
    mix = per_user.groupBy(DAY, "action").agg(
        F.sum("n").cast("long").alias("rows"), F.count("user").alias("users")
    )
    w = code_list(weights.select("action", F.col("weight").cast("int").alias("weight")))
    out = mix.join(w, "action", "left")
    return out.select(DAY, "action", "rows", "users", "weight", F.col("weight").isNotNull().alias("scored"))


def daily_active_users(scored: DataFrame) -> DataFrame:
    """Per day: distinct users, users with a scored action, all actions, total score."""
    per_user = scored.groupBy(DAY, "user").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("uscore").alias("score"),
        F.max(F.col("uscore").isNotNull()).alias("has_score"),
    )
    return per_user.groupBy(DAY).agg(
        F.count("user").alias("active_users"),
        F.count(F.when(F.col("has_score") & F.col("user").isNotNull(), F.lit(1))).alias("scored_users"),
        F.sum("n").cast("long").alias("actions"),
        F.sum("score").cast("long").alias("total_score"),
    )


def user_lifetime_scores(scored: DataFrame) -> DataFrame:
    """Per user over all days: score, scored and all actions, active days, first and last day."""
    per_day = scored.groupBy("user", DAY).agg(
        F.sum("uscore").alias("s"),
        F.count("uscore").alias("scored"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_day.groupBy("user").agg(
        F.sum("s").cast("long").alias("uscore"),
        F.sum("scored").cast("long").alias("scored_actions"),
        F.sum("n").cast("long").alias("all_actions"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )


def user_score_weekly(scored: DataFrame) -> DataFrame:
    """Score per user and Monday-to-Sunday week."""
    per_day = scored.groupBy("user", DAY).agg(F.sum("uscore").alias("s"))
    return (
        per_day.withColumn("week_start", week_start(DAY))
        .groupBy("week_start", "user")
        .agg(F.sum("s").cast("long").alias("uscore"), F.count(F.lit(1)).cast("int").alias("active_days"))
        .select("week_start", "user", "uscore", "active_days")
    )


def _day_number(day: str = DAY):
    return F.unix_date(parse_day(day))


def user_score_rolling(scores: DataFrame) -> DataFrame:
    """Per user and active day, the score over that day and the six calendar days before.

    The window is partitioned by user over daily rows, so a partition holds
    at most one row per day of history, however active the user is.
    """
    s = scores.where(F.col("user").isNotNull()).withColumn("__d", _day_number())
    w = Window.partitionBy("user").orderBy("__d").rangeBetween(-6, 0)
    return s.select(DAY, "user", "uscore", F.sum("uscore").over(w).cast("long").alias("uscore_7d"))


def user_score_changes(scores: DataFrame) -> DataFrame:
    """Each user's daily score against the user's previous active day."""
    s = scores.where(F.col("user").isNotNull())
    w = Window.partitionBy("user").orderBy(DAY)
    prev_day = F.lag(DAY).over(w)
    prev_score = F.lag("uscore").over(w)
    out = s.select(DAY, "user", "uscore", prev_day.alias("prev_day"), prev_score.alias("prev_uscore"))
    return out.withColumn("delta", (F.col("uscore") - F.col("prev_uscore")).cast("long"))


def user_active_streaks(actions: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive active calendar days.

    Gaps and islands: within a user, day number minus row number is constant
    along a run of consecutive days.
    """
    days = (
        actions.where(F.col("user").isNotNull())
        .select("user", DAY)
        .distinct()
        .withColumn("__d", _day_number())
    )
    w = Window.partitionBy("user").orderBy("__d")
    islands = days.withColumn("__g", F.col("__d") - F.row_number().over(w))
    runs = islands.groupBy("user", "__g").agg(
        F.count(F.lit(1)).alias("len"), F.min("__d").alias("start")
    )
    best = runs.groupBy("user").agg(
        F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("start"))).alias("best"),
        F.sum("len").cast("int").alias("active_days"),
    )
    return best.select(
        "user",
        (-F.col("best.neg_len")).cast("int").alias("longest_streak"),
        format_day(F.date_from_unix_date(F.col("best.start"))).alias("streak_start"),
        "active_days",
    )


def score_bucket(score):
    return (
        F.when(score.isNull(), "none")
        .when(score <= 4, "1-4")
        .when(score <= 19, "5-19")
        .when(score <= 49, "20-49")
        .otherwise("50+")
    )


def score_buckets_daily(scores: DataFrame) -> DataFrame:
    """Per day and band of daily score: users and their score sum."""
    s = scores.where(F.col("user").isNotNull())
    return (
        s.withColumn("bucket", score_bucket(F.col("uscore")))
        .groupBy(DAY, "bucket")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("uscore").cast("long").alias("score_sum"))
    )


def user_score_rank(scores: DataFrame, top: int = 100) -> DataFrame:
    """Daily leaderboard: users ranked by score, ranks up to ``top`` with ties."""
    s = scores.where(F.col("user").isNotNull() & F.col("uscore").isNotNull())
    return rank_with_ties(s, [DAY], "uscore", top, groups_are_days=True).select(DAY, "user", "uscore", "rank")


def user_value_segments(scored: DataFrame) -> DataFrame:
    """Per user, ratings of 1 to 5 for the last active day, the number of actions and the total score.

    A rating tells in which fifth of all users the figure lies; equal figures
    get equal ratings. Users are counted per distinct figure first. Few figures
    differ (the sum of n different counts grows with the square of n), and only
    the smallest figure of each rating goes back to the users.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    users = scored.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.max(DAY).alias("last_day"), F.count(F.lit(1)).alias("actions"), F.coalesce(F.sum("uscore"), F.lit(0)).cast("long").alias("uscore")
    ).checkpoint()
    out = users
    for figure, rating in (("last_day", "recency"), ("actions", "frequency"), ("uscore", "value")):
        upto = Window.partitionBy(F.lit(0)).orderBy(figure)
        counts = users.groupBy(figure).agg(F.count(F.lit(1)).alias("n"))
        ranked = counts.select(figure, F.sum("n").over(upto).alias("below"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("all"))
        rated = ranked.withColumn("rating", F.expr("(5 * below + all - 1) div all"))
        least = rated.agg(F.struct(*[F.min(F.when(F.col("rating") == r, F.col(figure))).alias(f"r{r}") for r in range(1, 6)]).alias("least")).scalar()
        out = out.withColumn(rating, F.greatest(*[F.when(F.col(figure) >= least[f"r{r}"], r) for r in range(1, 6)]))
    return out.withColumn("segment", F.concat("recency", "frequency", "value"))
