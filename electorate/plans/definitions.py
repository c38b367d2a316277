"""Reference implementations of the queries in plain DuckDB SQL, using their default arguments.

The statements favour clarity over performance, and the tests validate the queries against them.
They expect each input table as a view. A first line ``-- uses: a, b`` includes the statements with
those names as CTEs.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definition(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load ``NAME.sql`` from ``folder`` as a single statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(path: Path) -> None:
        statement = path.read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.+)", statement)
        for dependency in uses_match.group(1).split(", ") if uses_match else ():
            shared_path = SQL_FOLDER / "shared" / f"{dependency}.sql"
            add_cte(
                shared_path
                if shared_path.exists()
                else SQL_FOLDER / f"{dependency}.sql"
            )
        ctes.setdefault(path.stem, statement)

    add_cte(folder / f"{name}.sql")
    clauses = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
