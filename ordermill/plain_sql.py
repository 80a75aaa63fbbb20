"""DuckDB reference SQL for each query with an exactly defined result.

The Spark jobs are optimized for scale, while the SQL expresses the same results as directly as
possible. The tests compare the two. Each statement is stored under the query's name in its
package's `sql` folder, and may use the views in `sql/shared_views.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS = Path(__file__).parent / "sql" / "shared_views.sql"
VIEW_PATTERN = re.compile(r"^CREATE VIEW (\w+) AS\s+(.*?);$", re.MULTILINE | re.DOTALL)


def plain_sql(query: Callable) -> str | None:
    """Return self-contained SQL for `query`, or None if it has no exact reference statement."""
    sql_folder = Path(inspect.getfile(query)).parent / "sql"
    sql_path = sql_folder / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    view_paths = [
        path for path in (SHARED_VIEWS, sql_folder / SHARED_VIEWS.name) if path.exists()
    ]
    views = [
        view
        for path in view_paths
        for view in VIEW_PATTERN.findall(path.read_text("utf-8"))
    ]
    sql = sql_path.read_text("utf-8").strip()
    ctes = []
    for name, body in reversed(views):
        if re.search(rf"\b{name}\b", " ".join([sql, *ctes])):
            ctes.insert(0, f"{name} AS (\n{body}\n)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql
