"""DuckDB SQL that states what some jobs return, used to test the Spark plans.

Each ``sql/<job>.sql`` file reads the data folder's tables as views under
their own names (``snapshots``, ``catalogue``, ...).
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("snaplog.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def sql_for(job: str) -> str:
    return resources.files("snaplog.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")
