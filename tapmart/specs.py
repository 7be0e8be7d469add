"""Reference SQL queries that specify each job's output, for use in tests and as documentation.

Each package keeps its specs in its ``sql`` directory, as DuckDB queries over the source tables. They are
written for clarity on a single machine and share no code with the Spark jobs. A spec can declare
dependencies on other specs by starting with the line ``-- uses: name, name``.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
_PACKAGE_DIR = Path(__file__).parent


def has_spec(name: str) -> bool:
    """Return whether the spec ``name.sql`` exists."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def spec_sql(name: str) -> str:
    """Return the query in ``name.sql`` with its dependencies resolved."""
    return with_spec_ctes(_read_spec(name))


def with_spec_ctes(query: str) -> str:
    """Prepend the specs that ``query`` depends on as common table expressions."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(query, dependencies)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, dependencies: dict[str, str]) -> None:
    first_line = query.lstrip().partition("\n")[0]
    if not first_line.startswith(_USES_PREFIX):
        return
    for name in first_line.removeprefix(_USES_PREFIX).replace(",", " ").split():
        if name not in dependencies:
            body = _read_spec(name)
            _collect_dependencies(body, dependencies)
            dependencies[name] = body


def _read_spec(name: str) -> str:
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is named {name!r}")
    return path.read_text(encoding="utf-8")
