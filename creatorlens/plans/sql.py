"""Binding parameters into the reference SQL kept beside each job.

The SQL statements are plain text with ``$name`` placeholders; they state
what a job returns over the same tables (registered as views under their
names) and serve as independent checks of the DataFrame code.
"""

from __future__ import annotations

import datetime as _dt
from string import Template


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    return "'" + str(value).replace("'", "''") + "'"


class Raw(str):
    """SQL text to substitute verbatim (a subquery or an expression)."""


def bind(sql: str, **params) -> str:
    """Substitute ``$name`` placeholders with SQL literals.

    Values passed as ``Raw`` or under a name ending in ``_raw`` go in verbatim.
    """
    values = {}
    for key, value in params.items():
        if key.endswith("_raw") or isinstance(value, Raw):
            values[key] = str(value)
        else:
            values[key] = sql_literal(value)
    return Template(sql).substitute(values)
