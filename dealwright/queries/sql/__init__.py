"""DuckDB reference implementations of the queries expressible in SQL, written for clarity rather than speed.

Each file is named after its query and reads the exported tables as views. A `-- uses: a, b` line declares
dependencies on other files, whose results it reads as tables.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def text(name: str) -> str:
    """Read a query's SQL text, without its dependencies."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    direct_deps = [
        dep for line in _USES_PATTERN.findall(text(name)) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            query for dep in direct_deps for query in (*resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a statement with all dependencies inlined as CTEs, so it needs only the exported tables."""
    ctes = ",\n".join(
        f"{table} AS (\n{text(table)})" for table in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
