"""Age bands as a native expression and as a function callable from SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from admart.codes import AGE_BANDS, NO_BAND


def age_band(age: Column | str, bands=AGE_BANDS, text: bool = True) -> Column:
    """Band code of an integer age; the empty string outside every band or for NULL.

    String input must be an integer text; anything else ('abc', '18.5')
    gets the empty band. ``text=False`` spares integer columns that check.
    """
    c = F.col(age) if isinstance(age, str) else age
    n = F.when(c.cast("string").rlike("^-?[0-9]+\\z"), c.try_cast("int")) if text else c
    expr = None
    for code, _, lo, hi in bands:
        cond = n.between(lo, hi)
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return expr.otherwise(NO_BAND)


def age_band_sql_body(arg: str = "age", bands=AGE_BANDS) -> str:
    """The band rule as a SQL CASE over a STRING argument.

    Only integer text gets a band: padded (' 18') or decimal ('18.5') text
    gets the empty band, like any other non-integer.
    """
    n = f"try_cast({arg} AS INT)"
    whens = " ".join(f"WHEN {n} BETWEEN {lo} AND {hi} THEN '{code}'" for code, _, lo, hi in bands)
    return f"CASE WHEN {arg} RLIKE '^-?[0-9]+\\\\z' THEN CASE {whens} ELSE '{NO_BAND}' END ELSE '{NO_BAND}' END"


def register_age_band(spark: SparkSession, name: str = "age_band", bands=AGE_BANDS) -> str:
    """Register the band rule as a temporary SQL function ``name(age)``.

    It is a SQL function, not a Python UDF: the analyzer inlines its body,
    so calls stay JVM-side and inside generated code.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age STRING) RETURNS STRING "
        f"RETURN {age_band_sql_body('age', bands)}"
    )
    return name
