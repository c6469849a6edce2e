"""Reference SQL of the queries whose result SQL can state exactly.

Each file in ``sql/`` is named for what it computes and runs in DuckDB over the input
tables registered as views under their own names. The tests compare every query with
its SQL. Files that build on the same tables name them in a line ``-- common: <name>``,
which stands for the text of ``sql/common/<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``, with the common tables it names."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"^-- common: (\w+)\n", lambda found: (SQL_DIR / "common" / f"{found[1]}.sql").read_text(), text, flags=re.M)


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
