"""Reference implementations of the reports in DuckDB SQL, which the tests compare against.

Each ``<report>.sql`` reads the tables by name and uses the report's default parameters. It may
also reference the CTEs defined in ``shared/``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Load the SQL statements in ``folder`` by name, prepending the shared CTEs they depend on."""
    shared = {
        path.stem: path.read_text()
        for path in sorted((_SQL_DIR / "shared").glob("*.sql"))
    }

    def find_dependencies(sql: str) -> list[str]:
        direct_deps = [name for name in shared if re.search(rf"\b{name}\b", sql)]
        return [
            dep
            for name in direct_deps
            for dep in (*find_dependencies(shared[name]), name)
        ]

    def prepend_ctes(sql: str) -> str:
        ctes = [
            f"{name} AS (\n{shared[name]})"
            for name in dict.fromkeys(find_dependencies(sql))
        ]
        return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql

    return {
        path.stem: prepend_ctes(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }
