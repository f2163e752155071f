"""SQL specs that define each job's expected output, written for DuckDB over the input tables.

Each spec is a ``.sql`` file next to the code it describes, and tests check that code against it.
A spec can declare dependencies on other specs in a ``-- uses:`` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str, extra_dirs: Sequence[Path] = ()) -> bool:
    """Return whether the named spec exists in this package or in ``extra_dirs``."""
    return name in _find_spec_files(extra_dirs)


def build_spec_sql(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build a self-contained query for the named spec, with its dependencies as CTEs."""
    spec_files = _find_spec_files(extra_dirs)
    ctes = {}

    def add_cte(spec_name: str) -> None:
        sql = spec_files[spec_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(spec_name, f"{spec_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _find_spec_files(extra_dirs: Sequence[Path]) -> dict[str, Path]:
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
