"""DuckDB reference queries that the tests use to verify the output of the retail jobs.

They favour clarity over performance, and expect each table as a view of the same name.
"""

from importlib.resources import files


def load_statements(package: str = __name__) -> dict[str, str]:
    """Return a package's SQL statements keyed by file stem. Job queries are named after the job."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(package).iterdir()
        if file.name.endswith(".sql")
    }
