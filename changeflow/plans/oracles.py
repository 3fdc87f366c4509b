"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` computes the job's result from the log tables
registered as views under their names (``txn_log``, ``line_log``, ...).  A
first line ``-- include <file>`` prepends a shared ``WITH`` prefix.  The SQL
is a test oracle for the Spark jobs, not a way to run them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    first, _, rest = text.partition("\n")
    if first.startswith("-- include "):
        return load(first.removeprefix("-- include ").removesuffix(".sql").strip()) + "\n" + rest
    return text


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))


ORACLE_SQL = {name: load(name) for name in names()}
