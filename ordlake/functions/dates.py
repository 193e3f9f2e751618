"""Order-date text handling.

``data_pedido`` arrives as free text. It is *readable* only when it is exactly
``YYYY-MM-DD`` and names a real calendar day; everything else (``31/08/2026``,
``2026-02-30``, empty text, words) is kept as text and treated apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_date(text: str | Column) -> Column:
    """The date named by ``text``, or null when it is not a real ISO calendar date."""
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    ok = t.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == t)
    return F.when(ok, parsed)


def is_readable_date(text: str | Column) -> Column:
    """True when ``text`` is exactly ``YYYY-MM-DD`` and a real day; never null."""
    return readable_date(text).isNotNull()


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def iso_date_param(value: str) -> str:
    """Validate a run date given as ISO text; raise ``ValueError`` before any work."""
    import datetime as _dt
    import re

    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"run date must be ISO text YYYY-MM-DD, got {value!r}")
    _dt.date.fromisoformat(value)
    return value
