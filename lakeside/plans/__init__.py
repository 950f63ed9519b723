"""Jobs over the shop tables.  Each public job takes ``(spark, base_dir)``.

Next to a job's module, ``<job>.sql`` states in plain SQL what the job
returns, over views named after the tables.  The tests run that SQL in DuckDB
and compare it with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
