"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each query is named after its job and lives in the ``sql`` directory of the job's package. The
queries favor clarity over scalability, and the tests compare the Spark jobs against them. A
``{{name}}`` placeholder expands to a shared SQL fragment from ``operators/sql``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable
from types import ModuleType


def load_sql_definitions(*packages: ModuleType) -> dict[str, str]:
    """Return the fully expanded reference queries in the given packages, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): _expand_sql_template(file)
        for package in packages
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }


def _expand_sql_template(file: Traversable) -> str:
    fragments_dir = files("commitloom.operators") / "sql"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_template(fragments_dir / f"{match[1]}.sql"),
        file.read_text(),
    )
