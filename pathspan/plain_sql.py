"""Load the reference DuckDB SQL that query results are tested against."""

import re
import sys
from collections.abc import Callable
from pathlib import Path

_PLANS_DIR = Path(__file__).parent / "plans"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\.(\w+)\}")


def load_query_sql(query: Callable) -> str | None:
    """Load ``sql/<query name>.sql`` from the query module's directory, or return None if missing.

    Each ``${package.name}`` include expands to that plans package's statement, as a subquery.
    """
    module_dir = Path(sys.modules[query.__module__].__file__).parent
    sql_path = module_dir / "sql" / f"{query.__name__}.sql"
    return _expand_includes(sql_path) if sql_path.exists() else None


def _expand_includes(sql_path: Path) -> str:
    def render_subquery(include: re.Match) -> str:
        package, name = include.groups()
        return (
            "(\n" + _expand_includes(_PLANS_DIR / package / "sql" / f"{name}.sql") + ")"
        )

    return _INCLUDE_PATTERN.sub(render_subquery, sql_path.read_text(encoding="utf-8"))
