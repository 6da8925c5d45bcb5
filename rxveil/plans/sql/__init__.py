"""Reference implementations of the reports in plain DuckDB SQL.

The queries share no code with the Spark jobs and favour clarity over performance, so the
tests can cross-check the two implementations. ``<report>.sql`` may use the CTEs defined in
``_common.sql``, and expects each input table to be registered as a view.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent
COMMON_SQL_PATH = SQL_DIR / "_common.sql"


def load_statements(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load each report's SQL with the shared CTEs prepended, keyed by report name."""
    common_sql = COMMON_SQL_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{common_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(sql_dir.glob("[!_]*.sql"))
    }
