"""Expected results for each query, defined as plain DuckDB SQL over the input tables.

The statements in `sql/` are reference implementations for testing the Spark code and are not tuned
for scale. A statement declares dependencies with a `-- uses: a, b AS c` line. An alias also overrides
that name in all subsequent dependencies, except those declared with `-- uses apart: ...`.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_expected_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Load the SQL for the named query with its dependencies resolved."""
    return compose_sql(_read(name))


def compose_sql(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for isolated, line in re.findall(
            r"^-- uses( apart)?: (.*)$", sql, re.MULTILINE
        ):
            for dependency, _, alias in (
                item.partition(" AS ") for item in line.split(", ")
            ):
                if (alias or dependency) not in ctes:
                    ctes[alias or dependency] = (
                        load_expected_sql(dependency)
                        if isolated
                        else resolve_dependencies(_read(dependency))
                    )
        return sql

    resolve_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
