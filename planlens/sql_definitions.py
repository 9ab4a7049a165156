"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is named after its job and stored in the ``sql`` directory next to the job's code. The
queries favour readability over performance, and the tests compare job output against them.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def with_shared_terms(query: str) -> str:
    """Prepend the definitions in ``shared_terms.sql`` to make a query self-contained."""
    shared_sql = (PACKAGE_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query}\n)"


def sql_definitions() -> dict[str, str]:
    """Return the reference query for each job. Queries expect views named after the tables."""
    paths = sorted(PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: with_shared_terms(path.read_text(encoding="utf-8")) for path in paths
    }
