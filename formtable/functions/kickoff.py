"""Kick-off text to UTC time.

The feed writes kick-off times in several shapes. Accepted, all read as UTC:

* ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction, then ``Z`` or ``+hh:mm`` /
  ``-hh:mm`` (converted to UTC);
* ``yyyy-MM-dd HH:mm:ss`` with no zone;
* ``yyyy-MM-dd`` alone, as midnight.

Anything else (``TBD``, ``n/a``, empty, impossible dates) gives null. Each shape
is recognised with a regular expression, rewritten to the first shape with an
explicit zone and parsed once, so the result never depends on the session time
zone and bad text never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
SPACE_NO_ZONE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
ZONED_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_kickoff(text: Column | str) -> Column:
    """UTC timestamp of a kick-off text, or null when the text is not a time."""
    s = F.col(text) if isinstance(text, str) else text
    zoned = (
        F.when(s.rlike(ISO_ZONED), s)
        .when(s.rlike(SPACE_NO_ZONE), F.concat(F.regexp_replace(s, " ", "T"), F.lit("Z")))
        .when(s.rlike(DATE_ONLY), F.concat(s, F.lit("T00:00:00Z")))
    )
    return F.try_to_timestamp(zoned, F.lit(ZONED_PATTERN))


def kickoff_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def kickoff_month(text: Column | str) -> Column:
    """UTC month of a kick-off text as ``yyyy-MM``, or null when the text is not a time."""
    return F.date_format(kickoff_date(parse_kickoff(text)), "yyyy-MM")


def utc_literal(moment) -> Column:
    """A timestamp literal for a naive UTC ``datetime``, whatever the session zone."""
    return F.to_timestamp(F.lit(moment.strftime("%Y-%m-%dT%H:%M:%SZ")),
                          "yyyy-MM-dd'T'HH:mm:ssXXX")


def wall_clock_as_utc(ts: Column | str) -> Column:
    """A timestamp without zone read as a UTC wall-clock time, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    text = F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
