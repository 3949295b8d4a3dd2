"""Reference implementations of the queries in DuckDB SQL.

The statements share no code with the Spark jobs and ignore scalability, so they are short enough to read
as specifications and tests can compare the two. They assume that every table and churn class has rows,
whereas the Spark jobs also report empty groups. A file's `-- uses:` line lists the statements it depends
on; all other table references are input tables.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, statement: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", statement, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency, _read_sql_file(dependency))
        ctes.setdefault(name, f"{name} AS (\n{statement}\n)")

    add_cte("result", sql)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"


def _read_sql_file(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
