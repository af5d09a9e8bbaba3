"""DuckDB statements of job results, one file per job, used to test the Spark jobs.

Steps that several statements start with are kept once, in `blocks/`, and named in a statement as `{{block}}`.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def _text(*path: str) -> str:
    with open(os.path.join(SQL_DIR, *path)) as f:
        return f.read()


def statement(name: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _text("blocks", f"{m[1]}.sql").strip(), _text(f"{name}.sql"))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
