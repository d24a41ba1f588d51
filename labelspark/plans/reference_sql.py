"""DuckDB SQL stating what a job returns, kept beside the jobs as .sql files.

Each file is named after the job it describes and reads the project tables
as views under their table names.  Tests run it over the same tables and
compare its rows with the job's.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
