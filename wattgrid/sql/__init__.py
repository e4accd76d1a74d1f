"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each ``<job>.sql`` reads the tables as views named after their files
(``power_current``, ``price_staging``, ...).
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
