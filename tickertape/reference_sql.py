"""Reference SQL of the queries whose result plain SQL can state.

Each `operators/sql/<query>.sql` file is DuckDB SQL over the tables registered as views
under their names; the tests run it and compare its rows with the Spark query's.
Shared building blocks live in `operators/sql/common/<name>.sql`; a query that names a
block gets it, and the blocks it names in turn, as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
COMMON_DIR = SQL_DIR / "common"


def load_sql_folder(folder: Path) -> dict[str, str]:
    """Every `<name>.sql` of a folder, keyed by name."""
    return {p.stem: p.read_text() for p in sorted(Path(folder).glob("*.sql"))}


def strip_comments(text: str) -> str:
    """The SQL without whole-line `--` comments."""
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(text: str, name: str) -> bool:
    return re.search(rf"\b{re.escape(name)}\b", text) is not None


def with_blocks(body: str, blocks: dict[str, str]) -> str:
    """The query with every block it needs prepended as a common table expression."""
    order: list[str] = []

    def visit(text: str) -> None:
        for name, block in blocks.items():
            if name not in order and _uses(text, name):
                visit(block)
                if name not in order:
                    order.append(name)

    text = strip_comments(body)
    visit(text)
    if not order:
        return text
    ctes = ",\n".join(f"{name} AS (\n{strip_comments(blocks[name])}\n)" for name in order)
    if text[:4].upper() == "WITH":
        return f"WITH {ctes},\n{text[4:].lstrip()}"
    return f"WITH {ctes}\n{text}"


def reference_queries() -> dict[str, str]:
    """Reference SQL keyed by query name, shared blocks included."""
    blocks = load_sql_folder(COMMON_DIR)
    return {name: with_blocks(body, blocks) for name, body in load_sql_folder(SQL_DIR).items()}
