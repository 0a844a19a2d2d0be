"""Verdicts on URLs from a list of blocked and allowed sites and folders.

A URL is written out as all the sites and folders that hold it: its host
without 0, 1, 2 ... leading labels, with each leading part of its path. Short
prefixes of their digests are joined with those of the rules; the full digests
then confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.text import unused
from admart.operators.common import skewed_join

#: Hexadecimal digits of a digest that the join compares first.
PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_place(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``; both empty for null or where ``://`` is missing."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def _leading_parts(path: str) -> str:
    """All folders that hold the folder ``path``, itself included."""
    return f"transform(sequence(1, size(split({path}, '/')) - 1), i -> array_join(slice(split({path}, '/'), 1, i), '/') || '/')"


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict; columns of these names are replaced, all others kept.

    ``rules`` has the columns host, path and verdict. A rule holds for its host
    and all subdomains, where the URL's path starts with the rule's, which
    names a folder and so ends in ``/``. The longest rule counts, of equally
    long ones ``block``, and ``otherwise`` where none holds. ``rule`` is the
    rule's host and path, or null.
    """
    if not rules.where("host IS NULL OR path IS NULL OR NOT endswith(path, '/') OR NOT startswith(path, '/')").isEmpty():
        raise ValueError("a rule needs a host and a path that starts and ends with /")
    pages = with_place(pages.drop("host", "path", "rule", "verdict"), url)
    own, best = unused(pages, "place", "best")
    pages = pages.withColumn(own, F.concat("host", F.regexp_extract("path", "(?s)^.*/", 0)))
    rules = rules.selectExpr("host || path AS rule", "verdict", "sha2(host || path, 256) AS digest")
    rules = rules.withColumn("prefix", F.left("digest", F.lit(PREFIX)))
    places = pages.select(F.col(own).alias("place")).where("contains(place, '/')").distinct()
    places = places.withColumns({"site": F.substring_index("place", "/", 1), "folder": F.expr("substring(place, instr(place, '/'))")})
    sites = places.withColumn("site", F.explode(F.expr("transform(sequence(1, size(split(site, '[.]'))), i -> array_join(slice(split(site, '[.]'), i, 9999), '.'))")))
    sites = sites.withColumn("part", F.explode(F.expr(_leading_parts("folder"))))
    sites = sites.withColumn("full", F.sha2(F.concat("site", "part"), 256)).withColumn("prefix", F.left("full", F.lit(PREFIX)))
    longest = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "block").alias("block"), "rule", "verdict")).alias(best)
    found = sites.join(rules, "prefix").where("full = digest").groupBy(F.col("place").alias(own)).agg(longest)
    return (
        skewed_join(pages, found, own, "left")
        .withColumns({"rule": F.col(f"{best}.rule"), "verdict": F.coalesce(f"{best}.verdict", F.lit(otherwise))})
        .drop(own, best)
    )
