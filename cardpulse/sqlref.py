"""Reference SQL kept beside the operators: plain SQL over the input tables that
states what a query returns, used to test the Spark plans."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))


def reference_sql(name: str) -> str:
    hits = list(_ROOT.rglob(f"{name}.sql"))
    if len(hits) != 1:
        raise KeyError(f"no single reference SQL named {name!r}")
    return hits[0].read_text(encoding="utf-8")
