"""Reference SQL for queries whose result plain SQL can state.

Each ``plans/sql/<name>.sql`` computes the same rows as the job of that name,
written independently and tier by tier in DuckDB's dialect over views named
after the tables (``films``, ``articles``, ``film_csv``, ``article_xml``).
Tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text, read from ``plans/sql``."""
    folder = resources.files("cinelink.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
