"""Reference SQL queries that specify each job's expected output.

Each job with an exact result has a file ``sql/<job>.sql`` in its package. The query runs on DuckDB
over the input tables and favors clarity over scalability, so it serves both as documentation and as
an independent test oracle. A query can include another as a subquery with a ``{{name}}``
placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_specifications() -> dict[str, str]:
    """Return all reference queries by name, with includes expanded recursively."""
    sql_files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {file.stem: file.read_text(encoding="utf-8") for file in sql_files}

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
