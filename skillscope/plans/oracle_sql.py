"""DuckDB SQL that states what each job returns, for checking the Spark jobs.

Each ``sql/NAME.sql`` file is the check of the job of that name. A file
may start with ``-- include: a, b`` to put the named shared steps (their
common ``WITH`` clause) in front of it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
SHARED = {"qa_common", "qa_classify", "warehouse_common"}


def _resolve(name: str, seen: set[str]) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    parts = []
    if first.startswith("-- include:"):
        for inc in (x.strip() for x in first.split(":", 1)[1].split(",")):
            if inc and inc not in seen:
                seen.add(inc)
                parts.append(_resolve(inc, seen))
        text = "\n".join(text.splitlines()[1:])
    parts.append(text)
    return "\n".join(parts)


def sql(name: str) -> str:
    """Complete SQL of one check, with its shared steps in front."""
    return _resolve(name, set())


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)
