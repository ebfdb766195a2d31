"""Reference SQL for queries whose result SQL can state directly.

Each ``<query>.sql`` file here is written for DuckDB over the input tables
registered as views under their own names; the tests run it beside the
Spark job of the same name and compare the two results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
