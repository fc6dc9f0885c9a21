"""Reference SQL of the queries whose result SQL can state.

Each ``<query>.sql`` file beside the query modules is a DuckDB query over the
tables registered as views under their names. Tests run it next to the Spark
query and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("newslens.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (resources.files("newslens.plans") / f"{name}.sql").read_text(encoding="utf-8")
