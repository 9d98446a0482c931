"""Reference implementations of the reports in plain DuckDB SQL, used to verify the Spark jobs.

The queries favour readability over performance and never run on Spark. Each ``.sql`` file refers to the input
tables by name and declares its dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def build_sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query for the named file, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [
            path
            for folder in (*extra_folders, SQL_FOLDER)
            if (path := folder / f"{cte_name}.sql").exists()
        ]
        if not paths:
            raise FileNotFoundError(f"no SQL definition named {cte_name}")
        sql = paths[0].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
