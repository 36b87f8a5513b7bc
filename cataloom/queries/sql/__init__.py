"""Reference DuckDB SQL for each exact query, written against views named after the tables.

The tests compare Spark results with the results of these statements. A file declares the CTEs it
needs from `shared` with a directive such as ``-- uses: winners, totals``. The directive
``-- includes: name`` expands to another query's full statement.
"""

import re
from importlib.resources import files

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDES = re.compile(r"-- includes: (\w+)")


def sql_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def duckdb_sql(name: str) -> str:
    """Return a query's SQL with its shared CTEs and includes resolved."""
    statement = prepend_definitions(_read(f"{name}.sql"))
    return _INCLUDES.sub(lambda match: duckdb_sql(match[1]), statement)


def prepend_definitions(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for dependencies in _USES.findall(sql):
            for cte_name in dependencies.split(", "):
                cte_sql = _read(f"shared/{cte_name}.sql")
                collect_ctes(cte_sql)
                ctes.setdefault(cte_name, cte_sql)

    collect_ctes(statement)
    cte_clause = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return (
        f"WITH {cte_clause}\nSELECT * FROM (\n{statement})" if cte_clause else statement
    )


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text()
