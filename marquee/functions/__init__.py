"""Column expressions used by the reports.

All are built-in Spark expressions, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that stands for a missing name part in a display name.
NULL_TEXT = "null"

# Separator between a name and its count in a report line.
REPORT_ARROW = " -> "


WEEK_SECONDS = 7 * 24 * 3600
_FIRST_MONDAY = 4 * 24 * 3600  # 1970-01-05 in Unix time


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def actor_full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; a NULL part is written as ``null``.

    No trimming, case folding or Unicode normalization is applied, so names
    that differ in any code point stay different. Never NULL.
    """
    return F.concat(
        F.coalesce(_col(first), F.lit(NULL_TEXT)),
        F.lit(" "),
        F.coalesce(_col(last), F.lit(NULL_TEXT)),
    )


def strict_full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def report_line(name: str | Column = "actor_name", count: str | Column = "film_count") -> Column:
    """``<name> -> <count>``, the count in plain decimal digits."""
    return F.concat(_col(name), F.lit(REPORT_ARROW), _col(count).cast("string"))


def week_start(moment: str | Column) -> Column:
    """The start of the week that holds ``moment``: Monday, 00:00 UTC, in any session time zone."""
    seconds = F.unix_seconds(_col(moment))
    return F.timestamp_seconds(seconds - F.pmod(seconds - _FIRST_MONDAY, F.lit(WEEK_SECONDS)))


# Display names in SQL.
ACTOR_FULL_NAME_SQL = """
SELECT actor_id, coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null') AS actor_name
FROM actor
"""


__all__ = ["NULL_TEXT", "REPORT_ARROW", "WEEK_SECONDS", "actor_full_name", "report_line", "strict_full_name", "week_start"]
