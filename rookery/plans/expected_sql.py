"""Expected-result SQL for the queries whose result SQL can state, in DuckDB's dialect.

The statements run over the input tables registered as views under their own
names (``game_archive``, ``feed_lines``, ``move_log``, ``move_candidates``) and
serve as independent checks of the Spark jobs.  Each statement is one
``<query>.sql`` file in ``sql/``; statements that share cleaning steps get a
common prefix of CTEs (``archive_cleaning.sql`` or ``feed_cleaning.sql``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
_PREFIXES = {"archive": "archive_cleaning.sql", "feed": "feed_cleaning.sql"}


def _prefix_of(body: str) -> str | None:
    """The shared prefix a statement needs, named on its first line as ``-- uses: <prefix>``."""
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("-- uses:"):
        return first.split(":", 1)[1].strip()
    return None


def statement(name: str) -> str:
    """The full statement for one query."""
    body = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    prefix = _prefix_of(body)
    if prefix is None:
        return body
    return (SQL_DIR / _PREFIXES[prefix]).read_text(encoding="utf-8") + "\n" + body


def statements() -> dict[str, str]:
    """Every query that has an expected-result statement, by name."""
    shared = set(_PREFIXES.values())
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.name not in shared}
