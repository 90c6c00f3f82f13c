"""DuckDB SQL stating the expected results of jobs, used to test them.

Each `<job>.sql` file holds one SELECT over the staged CTEs defined in
`staging.sql` (themselves over the raw feed tables, registered as views
under their own names). `oracle_queries()` returns each job's complete
statement.
"""

from __future__ import annotations

from importlib import resources

PRELUDE_FILE = "staging.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def oracle_queries() -> dict[str, str]:
    prelude = _read(PRELUDE_FILE).strip().rstrip(";")
    out: dict[str, str] = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and entry.name != PRELUDE_FILE:
            body = entry.read_text().strip().rstrip(";")
            out[entry.name[:-4]] = f"{prelude}\n{body}"
    return out
