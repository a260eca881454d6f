"""Plain SQL statements of what the feed loads store, over the landed tables registered as views
under their table names. They state the expected stored tables independently of the loaders."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
