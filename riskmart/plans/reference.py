"""Reference SQL for checking: DuckDB statements stating what a query returns.

Each statement is a ``<query name>.sql`` file beside the code of its query
and reads the tables as views named after them. Jobs whose output depends
on a trained model or on freshly drawn ids have no statement.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = (_PACKAGE / "operators", _PACKAGE / "plans")


def reference_sql(name: str) -> str | None:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def reference_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
