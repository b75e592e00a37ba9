"""Row-level column expressions used by the fact table and the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The item statuses the shop uses, exactly as written in its data.
KNOWN_STATUSES = ["Complete", "Shipped", "Processing", "Cancelled", "Returned"]

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_is(status: Column | str, value: str) -> Column:
    """True only when the status text is exactly ``value``; NULL gives false.

    Case and surrounding spaces count: ``' Returned'`` is not a return.
    """
    return _col(status).eqNullSafe(F.lit(value))


def flag_returned(status: Column | str) -> Column:
    return status_is(status, "Returned")


def flag_cancelled(status: Column | str) -> Column:
    return status_is(status, "Cancelled")


def round_money(x: Column | str) -> Column:
    """Round a price to cents, half away from zero, as a double.

    Spark rounds the shortest decimal form of the double, so 1.005 gives
    1.01 and a float-noise value such as 19.989999771118164 gives 19.99.
    """
    return F.round(_col(x).cast("double"), 2)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month in UTC, as a date.

    Computed from the epoch offset, so the result does not depend on the
    session time zone.
    """
    micros, per_day = F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)
    day = F.call_function("div", micros - F.pmod(micros, per_day), per_day).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def month_text(month: Column | str) -> Column:
    """A month-start date as ``'YYYY-MM-DD'`` text; NULL stays NULL."""
    return F.date_format(_col(month), "yyyy-MM-dd")


def trimmed_status(status: Column | str) -> Column:
    """Status text without leading and trailing Unicode white space.

    Covers the no-break space, which ``trim`` leaves in place.
    """
    return F.regexp_replace(_col(status), r"(?U)^\s+|\s+$", "")
