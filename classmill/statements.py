"""Reference SQL implementations of the jobs, in DuckDB's dialect.

The statements are stored next to the jobs as `.sql` files and serve as an independent check on their
results. `$name` inside a statement is a placeholder for the statement in `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return the names accepted by `load_statement`."""
    return {path.stem for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load `name.sql`, recursively inlining the statements it references as subqueries."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z][a-z0-9_]*)", lambda match: f"(\n{load_statement(match[1])})", sql
    )
