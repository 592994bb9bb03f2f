"""Reference SQL that states what some queries return, for checking them.

Each ``<name>.sql`` file beside the operator modules is a DuckDB query over
the standard tables, registered as views under their table names. A file may
include another as ``${other}``, or as ``${other(table)}`` to run a shared
query over a different input table (the shared file names its input
``${messages}``).
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "operators")
_INCLUDE = re.compile(r"\$\{(\w+)(?:\((\w+)\))?\}")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str, messages: str = "raw_messages") -> str:
    """The SQL text of ``name`` with its includes expanded."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()

    def expand(m: re.Match) -> str:
        inner, arg = m.group(1), m.group(2)
        if inner == "messages":
            return messages
        return load(inner, arg or messages)

    return _INCLUDE.sub(expand, body)
