"""SQL statements of what some jobs compute, for checking them on another engine.

Each ``sql/<job>.sql`` file states the job's result with its default
parameters over views named after the tables (``topic_log``,
``offset_commits``, ``topic_catalog``, ``line_drops``) in DuckDB's dialect.
They serve as independent references in tests; the jobs never run them.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement of job ``name``."""
    with open(os.path.join(_DIR, f"{name}.sql")) as f:
        return f.read()
