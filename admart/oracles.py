"""DuckDB statements that state what each query returns.

They run over views named after the raw tables and serve as independent
checks of the Spark plans. Statements starting with an underscore are shared
building blocks, prepended as common table expressions:
``detail`` (customer detail over every day), ``mart_input``, ``scored`` and
``user_scores``.
"""

from __future__ import annotations

from importlib import resources

_CTES = (("detail", "_detail"), ("mart_input", "_mart_input"), ("scored", "_scored"), ("user_scores", "_user_scores"))


def _text(name: str) -> str:
    return resources.files("admart.operators").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def duckdb_statements() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    prefix = "WITH " + ",\n".join(f"{cte} AS ({_strip_comments(_text(src))})" for cte, src in _CTES)
    out = {}
    for entry in sorted(resources.files("admart.operators").joinpath("sql").iterdir()):
        fname = entry.name
        if not fname.endswith(".sql") or fname.startswith("_"):
            continue
        name = fname[: -len(".sql")]
        out[name] = f"{prefix}\n{_strip_comments(entry.read_text())}"
    return out
