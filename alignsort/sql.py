"""DuckDB statements of what the jobs return, used to test them.

Each job whose result is exact has a ``<job>.sql`` file beside the module that
implements it.  The files share the parsing rules in ``functions/sam_rules.sql``
(common table expressions over ``sam_lines``, ``sam_files`` and
``sort_requests``); :func:`expected_sql` joins the two into one statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_RULES = _ROOT / "functions" / "sam_rules.sql"


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql") if p != _RULES}


def available() -> list[str]:
    """Names of the jobs that have an expected-result statement."""
    return sorted(_index())


def expected_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``: shared rules, then the job's query."""
    return with_rules(_index()[name].read_text())


def with_rules(query: str) -> str:
    """A DuckDB query that goes on from the shared rules, as one statement.

    The rules cover the merged file too where the query mentions ``merged_sam_lines``.
    """
    body = query.strip()
    rules = _RULES.read_text().strip()
    if "merged_sam_lines" in body:
        both = "(SELECT * FROM sam_lines UNION ALL SELECT * FROM merged_sam_lines)"
        rules = rules.replace("line FROM sam_lines\n", f"line FROM {both}\n")
    return f"WITH {rules}\n{body}"
