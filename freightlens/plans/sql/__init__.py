"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file is one statement over the tables (registered as views
under their names). ``<query>.members.sql`` states the result of a query whose
surrogate ids are arbitrary, without the ids. Shared fragments live in
``_<fragment>.sql`` files and are pulled in with ``{{fragment}}`` markers.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_MARKER = re.compile(r"\{\{(\w+)\}\}")


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def render(query: str) -> str:
    """The full SQL of ``query`` with every fragment marker expanded."""

    def expand(text: str, depth: int = 0) -> str:
        if depth > 8:
            raise ValueError("fragments nest too deeply")
        return _MARKER.sub(lambda m: expand(_text("_" + m.group(1)), depth + 1), text)

    return expand(_text(query))


def available() -> list[str]:
    """Names of the queries that have SQL for their whole result."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_") and "." not in p.stem)


def members(query: str) -> str:
    """SQL for the id-free content of ``query`` (a query whose ids are arbitrary), markers expanded."""
    return render(f"{query}.members")
