"""Reference SQL for queries whose result plain SQL can state exactly.

Each file ``plans/sql/<query>.sql`` is a standalone SELECT over the tables as
views named after them; the tests compare each job with its SQL run in DuckDB.
Queries that issue new surrogate keys have no file: which key a new customer
gets is the job's choice, so their tests check the key rules instead.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("dimkeeper.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
