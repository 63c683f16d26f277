"""Text and time expressions: repository names, report quoting, UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Author dates look like 2024-01-02T03:04:05, optionally with Z or +hh:mm/-hh:mm.
AUTHOR_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_MICROS_PER_DAY = 86_400_000_000


def repo_full_name_from_comments_url(comments_url: Column) -> Column:
    """``owner/name`` from ``https://host/repos/owner/name/commits/sha/comments``:
    the 5th and 6th '/'-separated pieces (empty pieces count), joined by '/'.
    Missing pieces are left out, so short URLs give one piece or ''."""
    return F.array_join(F.slice(F.split(comments_url, "/", -1), 5, 2), "/")


def author_date_to_timestamp(author_date: Column) -> Column:
    """Event time of an author date, read in UTC; NULL unless the text has the
    exact form ``yyyy-MM-ddTHH:mm:ss[zone]`` and names a real instant."""
    has_zone = author_date.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
    explicit = F.when(has_zone, author_date).otherwise(F.concat(author_date, F.lit("Z")))
    parsed = F.try_to_timestamp(explicit, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(author_date.rlike(AUTHOR_DATE_PATTERN), parsed)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp as ``yyyy-MM-dd``, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_iso_seconds(ts: Column) -> Column:
    """A timestamp in UTC as ``yyyy-MM-ddTHH:mm:ss`` (no zone, no fraction).

    Jobs run with the session zone set to UTC (see ``commitpulse.session``)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def json_quote_or_null(text: Column) -> Column:
    """A string as JSON string text (quoted and escaped), or ``null`` for NULL."""
    quoted = F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")
    return F.when(text.isNull(), F.lit("null")).otherwise(quoted)
