"""Jobs over a folder of sensor tables and the SQL that states their results."""

from __future__ import annotations

from importlib import resources

# Packages whose sql/ folder holds one statement per job, named after the job.
_SQL_PACKAGES = ("faultline.plans", "faultline.streaming")


def _sql_files():
    for package in _SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        for path in folder.iterdir():
            if path.name.endswith(".sql"):
                yield path.name[:-4], path


def expected_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job `name` returns, if one is kept beside it."""
    for n, path in _sql_files():
        if n == name:
            return path.read_text()
    return None


def expected_sql_names() -> list[str]:
    return sorted(n for n, _ in _sql_files())
