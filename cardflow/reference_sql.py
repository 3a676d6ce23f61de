"""Reference SQL that states what a job returns, for checking it on DuckDB.

Each job with a reference has a ``<job>.sql`` file beside its code
(``plans/sql`` or ``streaming/sql``); files whose names start with ``_``
are shared fragments (deduplicated history, decoded topic, late-rule flags)
inserted where the query names them in braces. Tables are referenced by
their own names.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("cardflow.plans", "cardflow.streaming")


def _files():
    for package in _FOLDERS:
        folder = resources.files(package) / "sql"
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[:-4], entry.read_text(encoding="utf-8")


def _catalog() -> tuple[dict[str, str], dict[str, str]]:
    fragments, queries = {}, {}
    for name, text in _files():
        if name.startswith("_"):
            fragments[name[1:]] = text.strip()
        else:
            queries[name] = text.strip()
    return fragments, queries


def reference_sql(name: str) -> str:
    """The complete reference query of job ``name``."""
    fragments, queries = _catalog()
    text = queries[name]
    for fragment, body in fragments.items():
        text = text.replace("{" + fragment + "}", body)
    return text


def reference_names() -> list[str]:
    """Jobs that have a reference query."""
    return sorted(_catalog()[1])
