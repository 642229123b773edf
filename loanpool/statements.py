"""SQL statements of the jobs whose result plain SQL can state.

Each statement lives in a ``.sql`` file next to the module that builds the same
result with DataFrames, and is named after the job. They are written for a SQL
engine that sees each extract as a table under its own name, and serve as an
independent statement of what the job returns. Date placeholders
(``{as_of}``, ``{cutoff}``, ``{start_6m}`` ...) are filled from the run's
reporting dates.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from loanpool.functions.dates import ReportingDates

_ROOT = Path(__file__).parent


def statement_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))


def statement(name: str, as_of: dt.date | str, **params: str) -> str:
    """The SQL text of ``name`` with dates (and any extra ``params``) filled in."""
    matches = list(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    text = matches[0].read_text(encoding="utf-8")
    values = {**ReportingDates.for_run(as_of).as_sql_params(), **params}
    for key, value in values.items():
        text = text.replace("{" + key + "}", value)
    return text
