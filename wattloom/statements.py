"""Reference SQL for the named queries, used to cross-check their results on a second engine.

Each package stores its statements as `sql/<name>.sql`, written in DuckDB's dialect against a dataset's input tables.
Comment directives declare which other statements a file reads as tables:

    -- uses: hourly_fact daily_mart
    -- uses held_fact: hourly_fact current_readings=held_readings

The second form defines a named variant of a statement, with some of its tables overridden by other statements.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses ?(\w*): (.+)$", re.MULTILINE)


class StatementRegistry:
    """SQL statements loaded from the given root directories, keyed by name."""

    def __init__(self, *roots: Path) -> None:
        files = (file for root in roots for file in root.glob("*/sql/*.sql"))
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def standalone(self, name: str, overrides: Mapping[str, str] | None = None) -> str:
        """Build a self-contained statement with all its dependencies as common table expressions."""
        ctes = {
            table: f"SELECT * FROM {replacement}\n"
            for table, replacement in (overrides or {}).items()
        }
        self._add(name, ctes)
        definitions = ",\n".join(
            f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
        )
        return f"WITH {definitions}\nSELECT * FROM {name}\n"

    def _add(self, name: str, ctes: dict[str, str]) -> None:
        if name in ctes:
            return
        for variant, directive_args in _USES_PATTERN.findall(self._texts[name]):
            first, *rest = directive_args.split()
            overrides = dict(arg.split("=") for arg in rest) if variant else {}
            for dependency in overrides.values() if variant else (first, *rest):
                self._add(dependency, ctes)
            if variant:
                ctes[variant] = self.standalone(first, overrides)
        ctes[name] = self._texts[name]
