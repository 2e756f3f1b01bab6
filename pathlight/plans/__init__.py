"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the
input tables (plus keyword parameters with defaults) and returns a lazy
DataFrame; nothing is collected to the driver.

Where a job's result can be stated in SQL, the statement lives beside the job
in ``plans/sql/<job>.sql`` and is used by the test-suite as an independent
DuckDB check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what job ``name`` returns, over views named like the tables.

    A statement may start with ``-- uses: a, b`` naming shared fragments in
    ``plans/sql/common/``; those define CTEs that are placed first in the
    statement's WITH clause.
    """
    base = resources.files("pathlight.plans") / "sql"
    text = (base / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
    ctes = [(base / "common" / f"{p}.sql").read_text().strip() for p in parts]
    body = "\n".join(text.splitlines()[1:]).strip()
    assert body.upper().startswith("WITH"), name
    return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()


def available_sql() -> list[str]:
    base = resources.files("pathlight.plans") / "sql"
    return sorted(p.name[:-4] for p in base.iterdir() if p.name.endswith(".sql"))
