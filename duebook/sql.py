"""Reference SQL that defines the expected result of each query.

Each package keeps its statements in its `sql` folder, one file per query, in DuckDB's dialect. They are written
for clarity rather than scale, and the tests validate the Spark jobs against them.
"""

import re
from importlib import resources

# CTEs available to every statement. Each may depend on those listed before it.
_SHARED_CTES = (
    "judged_responses",
    "task_pages",
    "extracted",
    "documents",
    "landed",
    "sighted",
    "changed",
    "snapshot_groups",
    "walked_pages",
)


def load_statement(package: str, name: str) -> str:
    """Load the statement `name` from a package, including the shared CTEs it needs."""
    return with_shared_ctes(_read_sql_file(package, name))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes = []
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"\b(FROM|JOIN) {cte_name}\b", "\n".join([statement, *ctes])):
            ctes.insert(
                0, f"{cte_name} AS (\n{_read_sql_file('duebook.sources', cte_name)})"
            )
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def load_statements(package: str) -> dict[str, str]:
    """Load all of a package's statements, keyed by name."""
    sql_dir = resources.files(package) / "sql"
    names = (
        sorted(file.name.removesuffix(".sql") for file in sql_dir.iterdir())
        if sql_dir.is_dir()
        else []
    )
    return {name: load_statement(package, name) for name in names}


def _read_sql_file(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
