"""SQL statements (DuckDB dialect) of what each exact job returns.

Each file is named for the plan function whose result it restates, and reads
the tables as views named after them. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement of what the plan function ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
