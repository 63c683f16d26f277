"""Lookback intervals: ``<digits><h|d|w>`` turned into a request's cutoff time.

A request asks for an account's commits after ``as_of - interval``. The digits
may be any script's decimal digits (the accepted pattern is Unicode-aware) and
one trailing line feed is tolerated. Cutoffs before 0001-01-01 are dropped
instead of overflowing, so huge values can never fail a job.
"""

from __future__ import annotations

import datetime as _dt
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)

# Hours per interval unit: h(our), d(ay) = 24 h, w(eek) = 168 h.
UNIT_HOURS = {"h": 1, "d": 24, "w": 168}

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
_YEAR_ONE = _dt.datetime(1, 1, 1, tzinfo=_dt.timezone.utc)
_MICROS_PER_HOUR = 3_600_000_000


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, built
    from the Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_table()


def as_of_micros(as_of: _dt.datetime) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    delta = as_of - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def max_lookback_hours(as_of: _dt.datetime) -> int:
    """Largest lookback, in hours, whose cutoff is not before 0001-01-01."""
    return (as_of_micros(as_of) - as_of_micros(_YEAR_ONE)) // _MICROS_PER_HOUR


def lookback_parts(interval: Column) -> tuple[Column, Column]:
    """(digits as ASCII text, unit) of a valid interval, both NULL otherwise."""
    ascii_form = F.translate(interval, DIGITS_FROM, DIGITS_TO)
    valid = ascii_form.rlike(r"^[0-9]+[hdw]\n?\z")
    core = F.regexp_replace(ascii_form, r"\n\z", "")
    digits = F.when(valid, core.substr(F.lit(1), F.length(core) - 1))
    unit = F.when(valid, F.substring(core, -1, 1))
    return digits, unit


def request_cutoff(interval: Column, as_of: _dt.datetime = DEFAULT_AS_OF) -> Column:
    """``as_of - interval`` as a TIMESTAMP, NULL for an invalid interval or a
    cutoff before 0001-01-01."""
    digits, unit = lookback_parts(interval)
    significant = F.regexp_replace(digits, r"^0+(?=.)", "")
    # 18 digits always fit a BIGINT; anything longer is far beyond year 1.
    n = F.when(F.length(significant) <= 18, significant.cast("bigint"))
    limit = max_lookback_hours(as_of)
    hours_per = (F.when(unit == "h", F.lit(UNIT_HOURS["h"]))
                 .when(unit == "d", F.lit(UNIT_HOURS["d"]))
                 .when(unit == "w", F.lit(UNIT_HOURS["w"])))
    in_range = n <= (F.lit(limit) / hours_per).cast("bigint")
    micros = F.lit(as_of_micros(as_of)) - n * hours_per * F.lit(_MICROS_PER_HOUR)
    return F.when(in_range, F.timestamp_micros(micros))
