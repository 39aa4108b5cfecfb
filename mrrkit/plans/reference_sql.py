"""Reference SQL of the jobs, for differential tests.

Each ``sql/<query>.sql`` file beside the jobs states, in DuckDB SQL over the
source tables registered as views under their own names, what the job of the
same name returns with its default parameters. Shared common table
expressions live in ``sql/_<name>.sql`` and are spliced in where a query says
``{{name}}``. Tests run both and compare the results as bags of rows.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str) -> str:
    return _INCLUDE.sub(lambda m: (SQL_DIR / f"_{m.group(1)}.sql").read_text().strip(), text)


def reference_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
