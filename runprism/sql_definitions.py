"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each package keeps them in its `sql` folder, one file per result. They favor clarity over scalability and
share no code with the jobs; the tests compare the two. In a file, `{{name}}` references the result of
`name.sql`, and `{{name: x}}` expands to the expression in `name.sql` with x substituted for `$1`.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_RESULT_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")
_EXPRESSION_PLACEHOLDER = re.compile(r"\{\{(\w+): (.+?)\}\}")


def find(*extra_folders: Path) -> dict[str, Path]:
    """Return the SQL files under this package and `extra_folders`, keyed by file stem."""
    return {
        file.stem: file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in folder.rglob("*.sql")
    }


def build_statement(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Build a self-contained query over the input tables, with its dependencies as common table expressions."""
    files = files or find()
    ctes: dict[str, str] = {}

    def read_sql(file_stem: str) -> str:
        return files[file_stem].read_text(encoding="utf-8")

    def register_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = _EXPRESSION_PLACEHOLDER.sub(
                lambda m: f"({read_sql(m[1])})".replace("$1", f"({m[2]})"),
                read_sql(cte_name),
            )
            ctes[cte_name] = _RESULT_PLACEHOLDER.sub(lambda m: register_cte(m[1]), sql)
        return cte_name

    register_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
