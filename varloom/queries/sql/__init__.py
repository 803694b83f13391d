"""The queries restated in DuckDB SQL, as plainly as possible and with no regard for scale.

The tests compare each query with its file. A file reads the input tables by name, and other files that its
``-- uses:`` line names. ``{name}`` stands for the whole statement of another file, evaluated where it is written, so
that it sees the tables which the enclosing query has redefined.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct = [
        used
        for line in re.findall(r"^-- uses: (.+)$", _read_sql_file(name), re.MULTILINE)
        for used in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            step for used in direct for step in (*_resolve_dependencies(used), used)
        )
    )


def has_sql_file(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def build_sql_query(name: str) -> str:
    """One self-contained SELECT for the file of that name."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_read_sql_file(step)})"
        for step in (*_resolve_dependencies(name), name)
    )
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda nested: f"({build_sql_query(nested[1])})",
        f"WITH {steps}\nSELECT * FROM {name}",
    )
