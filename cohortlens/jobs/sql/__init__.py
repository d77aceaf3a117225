"""Reference implementations of each job, as plain DuckDB SQL over the raw tables.

The queries favour clarity over scalability and share no code with the jobs. Tests compare job
output against them. Each file declares its dependencies in a ``-- uses:`` line.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def build_query(name: str) -> str:
    """Build a self-contained query for the job ``name``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> list[str]:
    """Return the names of all queries, including intermediate queries shared by several jobs."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> list[str]:
    dep_lists = [
        line.removeprefix(_DEPENDENCY_PREFIX).split()
        for line in _read_sql_file(name).splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for deps in dep_lists
                    for dep in deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
