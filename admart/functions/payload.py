"""Fields of the JSON payload (``exts``) carried by raw session rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.codes import PAYLOAD_FIELDS


def payload_field(exts: Column | str, name: str) -> Column:
    """Top-level key ``name`` of the JSON text as a string.

    The first occurrence wins when a key repeats; JSON numbers come back in
    their shortest decimal form (``116.40`` gives ``116.4``); a missing key,
    JSON null, NULL input or text that is not one strict JSON object gives NULL.
    """
    c = F.col(exts) if isinstance(exts, str) else exts
    # get_json_object passes over nulls to a later value of the same key; the map keeps all entries in order.
    first_is_null = has_repeated_key(c) & F.try_element_at(F.from_json(c, "map<string,string>"), F.lit(name)).isNull()
    return F.when(is_json_object(c) & ~first_is_null, F.get_json_object(c, f"$.{name}"))


def payload_fields(exts: Column | str = "exts", names=PAYLOAD_FIELDS) -> list[Column]:
    """All payload fields, aliased by their names, in detail-table order."""
    return [payload_field(exts, n).alias(n) for n in names]


def is_json_object(exts: Column | str) -> Column:
    """True when the whole text is one JSON object, false otherwise (NULL too).

    Single-quoted names and text after the object make it false. Spark's JSON
    functions overlook both, but not when the text is read as an array's only
    element.
    """
    c = F.col(exts) if isinstance(exts, str) else exts
    elements = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.json_object_keys(c).isNotNull() & F.coalesce(F.size(elements) == 1, F.lit(False))


def has_repeated_key(exts: Column | str) -> Column:
    """True when a top-level key occurs more than once (false for NULL or invalid text)."""
    keys = F.json_object_keys(F.col(exts) if isinstance(exts, str) else exts)
    return F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False))


def with_payload_fields(df: DataFrame, exts: str = "exts", names=PAYLOAD_FIELDS) -> DataFrame:
    """``df`` with every payload field added as a column, same values as ``payload_field``.

    All fields come from one ``json_tuple`` parse. ``json_tuple`` keeps the
    last value of a repeated key where ``payload_field`` keeps the first, so
    rows with a repeated top-level key (found with one more parse of the key
    list) take their fields from ``payload_field`` instead. Measured on the
    session payloads this is about 1.8 times faster than one parse per field.
    """
    tmp = [f"__json_{n}" for n in names]
    parsed = df.select("*", F.json_tuple(F.col(exts), *names).alias(*tmp)).withColumns(
        {"__json_repeated": has_repeated_key(exts), "__json_whole": is_json_object(exts)}
    )
    fields = [
        F.when(F.col("__json_repeated"), payload_field(exts, n)).when(F.col("__json_whole"), F.col(t)).alias(n)
        for n, t in zip(names, tmp)
    ]
    return parsed.select(*df.columns, *fields)
