"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<job>.sql`` file is one query over the raw tables, registered as views under
their table names. Files starting with ``{panel}`` continue ``panel.sql``, an
independent SQL rebuild of the pooled panel's check columns, as further CTEs or a
final SELECT; ``{incomes}`` does the same for ``incomes.sql``, household members with
their equivalised income, which itself continues the panel.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
#: Files that others continue, each before those it continues itself.
_SHARED = ("incomes", "panel")


def load(name: str) -> str:
    """The complete SQL text of ``<name>.sql``."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    for shared in _SHARED:
        if f"{{{shared}}}" in text:
            text = text.replace(f"{{{shared}}}", (_HERE / f"{shared}.sql").read_text(encoding="utf-8"))
    return text


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every reference SQL file except the shared ones."""
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem not in _SHARED}
