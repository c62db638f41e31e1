"""Load the DuckDB statements kept beside the job modules (used to test the jobs)."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
