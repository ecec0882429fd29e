"""Reference SQL, written for DuckDB, stating what several analyses return.

Each ``.sql`` file sits beside the module it checks (``ratelens/plans/`` for
the analyses, ``ratelens/sources/`` for the landed-line parsers,
``ratelens/streaming/`` for the streamed results) and is named after the
analysis. The tables are expected as views under their own
names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = tuple(Path(__file__).parent / d for d in ("plans", "sources", "streaming"))


def reference_sql() -> dict[str, str]:
    """Analysis name -> SQL text, for every ``.sql`` file beside the plans and parsers."""
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
