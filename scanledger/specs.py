"""Reference queries in plain DuckDB SQL that define each job's expected output.

The queries live in the `sql` folder next to each job's code. They favour obvious correctness
over performance, and the tests compare job output against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def with_dependencies(sql: str) -> str:
    """Add a CTE to `sql` for each query listed in its `-- uses:` lines."""
    dependencies = [
        name.strip() for line in _USES_PATTERN.findall(sql) for name in line.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{load_spec_sql(name)}\n)" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def load_spec_sql(name: str) -> str:
    """Load the reference query `name`, which expects views named after the source tables."""
    return with_dependencies(find_spec_files()[name].read_text(encoding="utf-8"))
