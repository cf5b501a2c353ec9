"""Brute-force reference implementations of the exact corpus queries, in DuckDB SQL."""

from importlib.resources import files

_SQL_DIR = files("casetide.llm") / "sql"

FREQUENT_LINE_REMOVAL = (_SQL_DIR / "frequent_line_removal.sql").read_text(
    encoding="utf-8"
)
BENCHMARK_WINDOW_HITS = (_SQL_DIR / "benchmark_window_hits.sql").read_text(
    encoding="utf-8"
)
