"""Parsing of the call time texts.

Producers write times as ``yyyy-MM-dd HH:mm:ss.<digits>`` with no zone; times
are UTC. Two readings of the digits after the dot exist:

* ``millis`` (default): the digits count milliseconds added to the second, so
  ``.5`` is 5 ms, ``.05`` is 5 ms and ``.123456`` is 123,456 ms. This is how the
  original producers' date parser read them.
* ``decimal``: the digits are a decimal fraction of a second (``.5`` is 500 ms),
  at most six digits.

A text parses only when it has exactly that shape (an optional trailing ``Z`` is
allowed) and names a real calendar date and time. Anything else gives null.
All arithmetic is on epoch milliseconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a call time text: whole seconds, a dot, ASCII digits, optional Z. More than 14
# digits after leading zeros would count thousands of years of milliseconds and don't parse.
TIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.0*+[0-9]{0,14}+(?<=[0-9])Z?\z"

FRACTIONS = ("millis", "decimal")


def _micros(text: Column | str, fraction: str) -> Column:
    """Epoch microseconds of a call time text, or null when it does not parse.

    After the shape check the whole seconds sit at fixed positions, so they
    are cut out with ``substring`` and given an explicit ``+00:00`` offset (the
    result does not depend on the session time zone); the cast rejects
    impossible dates and times and is several times faster than a pattern.
    """
    if isinstance(text, str):
        text = F.col(text)
    if fraction not in FRACTIONS:
        raise ValueError(f"fraction must be one of {FRACTIONS}")
    seconds = F.unix_micros(F.concat(F.substring(text, 1, 19), F.lit("+00:00")).try_cast("timestamp"))
    digits = F.rtrim(F.substring(text, 21, 1 << 20), F.lit("Z"))
    if fraction == "millis":
        part = digits.cast("bigint") * 1000
    else:
        part = F.when(F.length(digits) <= 6, F.rpad(digits, 6, "0").cast("bigint"))
    return F.when(text.rlike(TIME_TEXT), seconds + part)


def time_millis(text: Column | str, fraction: str = "millis") -> Column:
    """Epoch milliseconds of a call time text, or null when it does not parse; fractions are cut off."""
    return F.unix_millis(F.timestamp_micros(_micros(text, fraction)))


def time_instant(text: Column | str, fraction: str = "millis") -> Column:
    """TIMESTAMP of a call time text, or null when it does not parse."""
    return F.timestamp_micros(_micros(text, fraction))


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(86_400_000)).cast("int"))


def utc_trunc_seconds(ts: Column, seconds: int) -> Column:
    """Truncate a TIMESTAMP to a multiple of ``seconds`` since the epoch (UTC hours, minutes)."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("bigint") * micros)
