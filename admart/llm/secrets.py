"""Keys, tokens and passwords in texts: a broad pattern finds candidates, a random forest drops false alarms.

Candidates are runs that look like keys, and whatever is assigned to a word such
as password, of any length and with any characters. The forest sees a candidate's length, its mix of and changes between kinds of
characters, how much of it common words cover, whether it is part of a path or
address, whether it reads like prose or a placeholder, and the words next to it. It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.text import unused
from admart.sources.tables import ensure_checkpoint_dir

#: Runs of twelve or more letters, digits and signs that keys are made of, with at least one digit.
KEY = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
#: Characters before and after a candidate that count as its surroundings.
NEAR = 32
#: Labelled findings that the forest learns from, on average.
FIT_ROWS = 20_000
TREES, DEPTH = 20, 6

#: Words that precede secrets, and words that precede harmless identifiers.
SECRET_WORDS = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth|bearer"
PLAIN_WORDS = "sha1|sha256|md5|hash|commit|checksum|digest|uuid|guid|version|order|invoice|phone|card|isbn"
#: Words that names, paths and placeholders are made of.
COMMON_WORDS = (
    "example|sample|test|dummy|placeholder|changeme|your|here|user|admin|name|data|file|image|page|index|home|public|static|"
    "config|default|value|number|version|build|release|server|client|service|module|class|object|string|array|table|column|"
    "article|product|category|search|local|http|https|html|json|utf|iso"
)
#: Formats that issuers publish for their keys.
ISSUED = "^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abpr]-[0-9A-Za-z-]{10,}$|^sk_live_[0-9A-Za-z]{16,}$|^AIza[0-9A-Za-z_-]{35}$"
#: What stands between a name and its value, up to an opening quote.
SIGN = "[\"']?+\\s*+(?>:=|=>|={2,3}(?=[\\s\"'])|[=:])\\s*+"
ASSIGNED = f"(?i)({SECRET_WORDS}){SIGN}[\"']?$"
#: A quoted value goes up to the closing quote on its line. Any other goes up to a space, without the punctuation
#: before it, or up to where the string around it ends or the next ``name=`` of a list begins.
VALUE = (
    "(?:\"(?:[^\"\\\\\r\n]|\\\\.)++(?=\")|'(?:[^'\\\\\r\n]|\\\\.)++(?=')|"
    "[\"']?+(?:[^\\s,;.)\\]}\"'&]++|&(?![\\w.-]++=)|(?![\"'][,;:)\\]}>]|[,;][\\w.-]++=)[,;.)\\]}\"']++(?=\\S))++)"
)
#: Keys, and values assigned to secret words together with the sign before them.
CANDIDATE = f"{KEY}|(?<=[A-Za-z])(?=[\"']?+\\s*+[=:])(?<=(?i:{SECRET_WORDS})){SIGN}{VALUE}"
LEAD = f"^{SIGN}[\"']?+"
#: Values that stand for a secret: nothing, a type, a variable, a call, a blank to fill in.
STAND_IN = (
    "(?i)^(null|none|nil|undefined|true|false|str|string|text|required|optional|changeme|x{3,}|[*.]+|\\$\\{?\\w+\\}?|%\\w+%|<[^>]*>?|"
    "\\{\\{.*|[a-z_][\\w.]*\\(.*|(os\\.environ|process\\.env)\\b.*|your[_-].*)$"
)
#: Ordinary words, which are prose where they follow a colon and the line goes on after them.
WORDS = "^(?:\\p{Lu}?[\\p{Ll}\\p{Lo}' ,;.!?]++)++$"


def _lead(match: Column) -> Column:
    """The sign and opening quote that a match of ``CANDIDATE`` starts with; empty for keys."""
    return F.regexp_extract(match, LEAD, 0)


def _candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, place, before, candidate, after)``, where ``place`` counts the candidates of a text from 0."""
    found = docs.where(F.col(text).rlike(CANDIDATE)).select(F.col(key).alias(key), F.col(text).alias("_text"), F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("found"))
    near, none = F.lit(NEAR), F.lit("")
    lead = lambda i: F.coalesce(_lead(F.get("found", i)), none)
    # A name that is a candidate itself still stands before its value.
    name = lambda x, i: F.when((x == "") & (i > 0), F.right(F.get("found", i - 1), near)).otherwise(F.right(x, near))
    rest = F.transform(
        F.split("_text", CANDIDATE, -1),
        lambda x, i: F.struct(F.left(F.concat(F.left(x, near), lead(i)), near).alias("l"), F.right(F.concat(name(x, i), lead(i)), near).alias("r")),
    )
    return (
        found.select(key, "found", rest.alias("rest"))
        .select(key, "rest", F.posexplode("found").alias("place", "match"))
        .select(key, "place", F.expr("rest[place].r").alias("before"), F.regexp_replace("match", LEAD, "").alias("candidate"), F.expr("rest[place + 1].l").alias("after"))
    )


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, before, candidate, after)`` for every candidate in the texts; none for null texts."""
    return _candidates(docs, key, text).drop("place")


def _harmless() -> Column:
    """Whether a value assigned to a secret word is a stand-in or the next words of a sentence."""
    prose = F.col("before").rlike("[A-Za-z]:\\s+[\"']?$") & F.col("candidate").rlike(WORDS) & ~F.col("after").rlike("^[\"']?[ \\t]*([\r\n]|$)")
    return F.col("candidate").rlike(STAND_IN) | prose


def label_by_format(found: DataFrame) -> DataFrame:
    """Findings with ``secret`` 1 for keys in a published format and for what is assigned to a telling name, else 0.

    Stand-ins such as ``null`` and the next words of a sentence count as 0.

    These labels serve where no reviewed findings are at hand.
    """
    return found.withColumn("secret", (F.col("candidate").rlike(ISSUED) | F.col("before").rlike(ASSIGNED) & ~_harmless()).cast("int"))


def _features() -> dict[str, Column]:
    c, before, after = F.col("candidate"), F.col("before"), F.col("after")
    size = F.length(c)
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / size
    flag = lambda x: x.cast("double")
    return {
        "f_length": size.cast("double"),
        "f_digits": share("[0-9]"),
        "f_upper": share("[A-Z]"),
        "f_hex": share("[0-9a-f]"),
        "f_changes": share("(?<=[a-z])(?=[0-9A-Z])|(?<=[A-Z])(?=[0-9a-z])|(?<=[0-9])(?=[A-Za-z])"),
        "f_common": 1 - F.length(F.regexp_replace(F.lower(c), COMMON_WORDS, "")) / size,
        "f_path": flag(c.rlike("/.*/") | before.rlike("[/.@]$") | after.rlike("^[/.@][A-Za-z0-9]")),
        "f_assigned": flag(before.rlike("[=:][\"']?\\s*[\"']?$")),
        "f_secret_word": flag(before.rlike(f"(?i)({SECRET_WORDS})[^A-Za-z]*$")),
        "f_harmless": flag(_harmless()),
        "f_plain_word": flag(before.rlike(f"(?i)({PLAIN_WORDS})[^A-Za-z]*$")),
    }


def _vectors(found: DataFrame) -> DataFrame:
    features = _features()
    rows = found.withColumns(features)
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).drop(*features)


class FalseAlarmFilter:
    """A random forest fitted on labelled findings; with one kind of label only, that label for every finding."""

    def __init__(self, labelled: DataFrame):
        rows = labelled.where("secret IN (0, 1)")
        count = {r[0]: r[1] for r in rows.groupBy("secret").count().collect()}
        self.forest, self.constant = None, float(count.get(1, 0) > 0)
        if len(count) == 2:
            share = F.when(F.col("secret") == 1, FIT_ROWS / 2 / count[1]).otherwise(FIT_ROWS / 2 / count[0])
            rows = rows.where(F.pmod(F.xxhash64("before", "candidate", "after"), F.lit(1_000_000)) < share * 1_000_000)
            rows = _vectors(rows.coalesce(8)).select("features", F.col("secret").cast("double").alias("label"))
            self.forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)

    def probability(self, found: DataFrame) -> DataFrame:
        """``found`` with the probability that each finding is a secret."""
        if self.forest is None:
            return found.withColumn("probability", F.lit(self.constant))
        kept = found.columns
        scored = self.forest.transform(_vectors(found))
        return scored.withColumn("chance", vector_to_array("probability")[1]).select(*kept, F.col("chance").alias("probability"))


def _secrets(docs: DataFrame, key: str, text: str, labelled: DataFrame | None) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    found = _candidates(docs, key, text).checkpoint()
    model = FalseAlarmFilter(label_by_format(found) if labelled is None else labelled)
    return model.probability(found).where("probability >= 0.5")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """``(key, before, candidate, after, probability)`` for every secret, once per occurrence.

    ``labelled`` has the columns before, candidate, after and secret (1 or 0);
    without it the forest learns from the candidates' own formats. Null and
    empty texts hold nothing, and an empty table gives an empty result.
    """
    return _secrets(docs, key, text, labelled).drop("place")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay.

    Secrets that look like keys are replaced wherever the text repeats them,
    others only where they were found, as a short password may be a common word.
    """
    row, places, longest_first = unused(docs, "_row", "_places", "_keys")
    rows = docs.withColumn(row, F.xxhash64(text))
    keys = F.collect_set(F.when(F.col("candidate").rlike(f"^{KEY}$"), F.col("candidate")))
    found = _secrets(rows, row, text, labelled).groupBy(row).agg(
        F.collect_set("place").alias(places), F.array_sort(keys, lambda a, b: F.length(b) - F.length(a)).alias(longest_first)
    )
    parts = F.transform(
        F.regexp_extract_all(text, F.lit(CANDIDATE), 0),
        lambda x, i: F.when(F.array_contains(places, i), F.concat(_lead(x), F.lit(mask))).otherwise(x),
    )
    in_place = F.array_join(F.zip_with(F.split(text, CANDIDATE, -1), parts, lambda x, part: F.concat(x, F.coalesce(part, F.lit("")))), "")
    masked = F.aggregate(longest_first, in_place, lambda t, s: F.replace(t, s, F.lit(mask)))
    return rows.join(found, row, "left").withColumn(text, F.when(F.col(places).isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)
