"""End-to-end jobs and reports composed from the operators, one function per job.

Every job takes ``(spark, tables_dir)``. Many reports come with a DuckDB statement in ``sql/``
stating the same result over the same tables, used to check the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating report ``name``'s result, or None when there is none."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
