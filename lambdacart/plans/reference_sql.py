"""Reference SQL for the queries with a fixed answer, for DuckDB over the input
tables registered as views under their own names.

Each query's statement is ``sql/<query name>.sql``; it runs after the shared
relations of ``sql/_base.sql`` (a statement starting with ``,`` adds relations of
its own). Tests run these in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("lambdacart.plans") / "sql"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def statement(name: str) -> str:
    base = (_SQL / "_base.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text().strip()
    sep = "\n" if body.startswith(",") else "\n"
    return f"WITH {base.strip()}\n{sep}{body}"


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
