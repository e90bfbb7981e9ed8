"""Reference SQL that specifies the expected result of each query.

Each package has ``sql/<query>.sql`` files next to its ``queries.py``, written for DuckDB over views
named after the source tables. The statements favor clarity over scalability, so they serve as both
documentation and an independent check of the Spark jobs.
"""

from collections.abc import Callable
from importlib.resources import files


def get_spec_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs in ``shared_terms.sql`` so that the statement can reference them."""
    shared_ctes = (files(__package__) / "shared_terms.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"
